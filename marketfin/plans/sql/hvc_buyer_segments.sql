-- Frequency-by-basket segmentation of high-value customers.
-- needs: mart_high_value_customers
SELECT customer_unique_id, customer_state, total_orders, total_payment_value, avg_payment_value,
       clv_estimate,
       CASE WHEN total_orders >= 2 AND avg_payment_value >= m THEN 'High Frequency + High Basket'
            WHEN total_orders >= 2 AND avg_payment_value < m THEN 'High Frequency + Low Basket'
            WHEN total_orders < 2 AND avg_payment_value >= m THEN 'Low Frequency + High Basket'
            ELSE 'Low Frequency + Low Basket' END AS buyer_type
FROM mart_high_value_customers,
     (SELECT (sum(avg_payment_value::DECIMAL(38,10)) / count(avg_payment_value)) AS m FROM mart_high_value_customers)
ORDER BY total_payment_value DESC
