-- Full state-by-type matrix.
-- needs: mart_geo_payment
SELECT customer_state, payment_type, total_transactions,
       round(CAST(CAST(total_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_revenue,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value,
       high_value_customer_count,
       round(CAST(CAST(pct_high_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_high_value
FROM mart_geo_payment ORDER BY customer_state, total_transactions DESC
