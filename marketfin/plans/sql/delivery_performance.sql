-- Delivered orders, late share, delivery days and delay by state and purchase month.
-- needs: fact_orders, dim_customer
SELECT c.customer_state, year(CAST(o.date_id AS DATE)) AS year, month(CAST(o.date_id AS DATE)) AS month,
       count(*) AS delivered_orders, sum(o.is_late) AS late_orders,
       round(CAST(CAST(sum(o.is_late) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS late_pct,
       round(CAST(CAST(sum(o.days_to_deliver_actual::DECIMAL(38,18)) / count(o.days_to_deliver_actual) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_days_to_deliver,
       round(CAST(CAST(sum(o.delivery_delay_days::DECIMAL(38,18)) / count(o.delivery_delay_days) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_delay_days
FROM fact_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
WHERE o.is_delivered = 1
GROUP BY c.customer_state, year(CAST(o.date_id AS DATE)), month(CAST(o.date_id AS DATE))
ORDER BY year, month, customer_state
