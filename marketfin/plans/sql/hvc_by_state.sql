-- High-value customers per state.
-- needs: mart_high_value_customers
SELECT customer_state, count(*) AS hvc_count,
       round(sum(total_payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue,
       (CASE WHEN (sum(total_payment_value::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(total_payment_value::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(total_payment_value), 0)) * 10000000000) // (2 * (nullif(count(total_payment_value), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_spend,
       (CASE WHEN (sum(clv_estimate::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(clv_estimate::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(clv_estimate), 0)) * 10000000000) // (2 * (nullif(count(clv_estimate), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_clv
FROM mart_high_value_customers GROUP BY customer_state ORDER BY total_revenue DESC
