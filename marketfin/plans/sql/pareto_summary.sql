-- Cumulative customers and revenue by percentile band.
-- needs: mart_revenue_concentration
WITH bands AS (
    SELECT CASE WHEN rank_pct <= 10 THEN 'Top 10%' WHEN rank_pct <= 20 THEN 'Top 20%'
                WHEN rank_pct <= 30 THEN 'Top 30%' WHEN rank_pct <= 50 THEN 'Top 50%'
                ELSE 'Bottom 50%' END AS customer_segment,
           count(*) AS n, round(sum(total_payment_value::DECIMAL(38,10)), 2) AS rev,
           min(rank_pct) AS min_rank, max(cumulative_revenue_pct) AS max_cum
    FROM mart_revenue_concentration GROUP BY 1
)
SELECT customer_segment, sum(n) OVER (ORDER BY min_rank)::BIGINT AS cumulative_customers,
       sum(rev) OVER (ORDER BY min_rank)::DOUBLE AS cumulative_revenue,
       round(CAST(CAST(max_cum AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS cumulative_revenue_pct
FROM bands ORDER BY min_rank
