-- Each state's most used payment type(s), ties kept.
-- needs: mart_geo_payment
SELECT customer_state, payment_type, total_transactions,
       round(CAST(CAST(total_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_revenue,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value
FROM mart_geo_payment
WHERE customer_state IS NOT NULL
  AND (customer_state, total_transactions) IN (
      SELECT (customer_state, max(total_transactions)) FROM mart_geo_payment GROUP BY customer_state)
ORDER BY total_revenue DESC
