-- The twenty high-value customers with the highest lifetime value.
-- needs: mart_high_value_customers
SELECT customer_unique_id, customer_state, total_orders,
       round(CAST(CAST(total_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_spend,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_order_value,
       preferred_payment_type, recency_days,
       round(CAST(CAST(clv_estimate AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS clv_estimate
FROM mart_high_value_customers
ORDER BY clv_estimate DESC NULLS LAST, customer_unique_id, customer_state NULLS FIRST
LIMIT 20
