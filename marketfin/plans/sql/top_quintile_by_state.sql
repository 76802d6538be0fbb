-- Top fifth of spenders per state.
-- needs: mart_revenue_concentration
SELECT customer_state, count(*) AS customer_count,
       round(sum(total_payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue,
       (CASE WHEN (sum(rank_pct::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(rank_pct::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(rank_pct), 0)) * 10000000000) // (2 * (nullif(count(rank_pct), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_rank_pct,
       round(CAST(CAST(min(rank_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS best_rank_pct
FROM mart_revenue_concentration WHERE rank_pct <= 20
GROUP BY customer_state ORDER BY total_revenue DESC
