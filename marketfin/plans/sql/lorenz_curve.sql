-- Lorenz points per whole-percent rank, rounded half to even.
-- needs: mart_revenue_concentration
SELECT rp::DOUBLE AS rank_pct, max(cumulative_revenue_pct) AS cumulative_revenue_pct, rp::DOUBLE AS equality_line
FROM (SELECT round_even(CAST(CAST(rank_pct AS VARCHAR) AS DECIMAL(38,18)), 0) AS rp, cumulative_revenue_pct
      FROM mart_revenue_concentration)
GROUP BY rp ORDER BY rp
