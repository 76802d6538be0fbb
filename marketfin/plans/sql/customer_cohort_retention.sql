-- Persons by first purchase month and their orders in later months.
-- needs: clean_orders, clean_customers, clean_payments
WITH paid AS (
    SELECT order_id, sum(payment_value::DECIMAL(38,10)) AS paid FROM clean_payments GROUP BY order_id
), bought AS (
    SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS purchase_month, p.paid
    FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id LEFT JOIN paid p ON o.order_id = p.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
), placed AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY person) AS cohort FROM bought
), sizes AS (
    SELECT cohort, count(DISTINCT person) AS cohort_size FROM placed GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', cohort, purchase_month) AS INTEGER) AS months_since,
    cohort_size, count(DISTINCT person) AS active_customers, count(*) AS total_orders,
    coalesce(sum(paid), 0)::DOUBLE AS total_payment_value,
    count(DISTINCT person)::DOUBLE / cohort_size * 100 AS retention_pct
FROM placed JOIN sizes USING (cohort)
GROUP BY cohort, purchase_month, cohort_size
