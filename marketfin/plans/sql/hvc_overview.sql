-- One-row summary of high-value customers.
-- needs: mart_high_value_customers
SELECT count(*) AS total_hvc_count,
       round(sum(total_payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_hvc_revenue,
       (CASE WHEN (sum(total_payment_value::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(total_payment_value::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(total_payment_value), 0)) * 10000000000) // (2 * (nullif(count(total_payment_value), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_hvc_spend,
       round(CAST(CAST(avg(total_orders) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_orders_per_hvc,
       (CASE WHEN (sum(clv_estimate::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(clv_estimate::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(clv_estimate), 0)) * 10000000000) // (2 * (nullif(count(clv_estimate), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_clv,
       round(CAST(CAST(avg(recency_days) AS VARCHAR) AS DECIMAL(38,18)), 0)::DOUBLE AS avg_recency_days
FROM mart_high_value_customers
