-- Payments by state and type with mean coordinates and high-value persons.
-- needs: person_payments
WITH person_spend AS (
    SELECT customer_unique_id, sum(payment_value::DECIMAL(38,10)) AS spend
    FROM person_payments WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
), ordered AS (
    SELECT spend, row_number() OVER (ORDER BY spend) AS r, count(*) OVER () AS n
    FROM person_spend WHERE spend IS NOT NULL
), high_value AS (
    SELECT customer_unique_id FROM person_spend
    WHERE spend >= (SELECT max(spend) FROM ordered WHERE r = ceil(n * 0.75))
)
SELECT p.customer_state, p.payment_type,
       count(*) AS total_transactions,
       sum(p.payment_value::DECIMAL(38,10))::DOUBLE AS total_payment_value,
       (sum(p.payment_value::DECIMAL(38,10)) / count(p.payment_value))::DOUBLE AS avg_payment_value,
       count(DISTINCT h.customer_unique_id) AS high_value_customer_count,
       round(CAST(CAST(count(DISTINCT h.customer_unique_id) * 100.0
             / nullif(count(DISTINCT p.customer_unique_id), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_high_value,
       avg(p.lat) AS avg_lat, avg(p.lng) AS avg_lng
FROM person_payments p LEFT JOIN high_value h ON p.customer_unique_id = h.customer_unique_id
GROUP BY p.customer_state, p.payment_type
