-- High-value customers by days since their last order.
-- needs: mart_high_value_customers
SELECT recency_segment, count(*) AS customer_count,
       (CASE WHEN (sum(total_payment_value::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(total_payment_value::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(total_payment_value), 0)) * 10000000000) // (2 * (nullif(count(total_payment_value), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_spend,
       (CASE WHEN (sum(clv_estimate::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(clv_estimate::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(clv_estimate), 0)) * 10000000000) // (2 * (nullif(count(clv_estimate), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_clv,
       round(CAST(CAST(avg(total_orders) AS VARCHAR) AS DECIMAL(38,18)), 1)::DOUBLE AS avg_orders
FROM (SELECT *, CASE WHEN recency_days <= 30 THEN 'Active (≤30d)'
                     WHEN recency_days <= 90 THEN 'Recent (31-90d)'
                     WHEN recency_days <= 180 THEN 'Lapsing (91-180d)'
                     ELSE 'Churned (180d+)' END AS recency_segment
      FROM mart_high_value_customers)
GROUP BY recency_segment ORDER BY min(recency_days)
