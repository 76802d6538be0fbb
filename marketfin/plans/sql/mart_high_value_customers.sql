-- Top-quartile (person, state) spenders with preferred type, dates, recency and CLV.
-- needs: person_payments, preferred_payment_type, fact_orders
WITH spend AS (
    SELECT customer_unique_id, customer_state,
           count(DISTINCT order_id) AS total_orders,
           sum(payment_value::DECIMAL(38,10)) AS total,
           sum(payment_value::DECIMAL(38,10)) / count(payment_value) AS mean,
           count(payment_value) AS cnt,
           sum(is_installment) * 100.0 / count(is_installment) AS pct_inst,
           sum(payment_installments) * 1.0 / count(payment_installments) AS avg_inst
    FROM person_payments WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id, customer_state
), ordered AS (
    SELECT total, row_number() OVER (ORDER BY total) AS r, count(*) OVER () AS n
    FROM spend WHERE total IS NOT NULL
), threshold AS (
    SELECT max(total) AS t FROM ordered WHERE r = ceil(n * 0.75)
), dates AS (
    SELECT p.customer_unique_id, min(o.date_id) AS first_order_date, max(o.date_id) AS last_order_date
    FROM fact_orders o
    JOIN (SELECT DISTINCT order_id, customer_unique_id FROM person_payments
          WHERE customer_unique_id IS NOT NULL) p ON o.order_id = p.order_id
    GROUP BY p.customer_unique_id
), newest AS (
    SELECT max(date_id) AS d FROM fact_orders
)
SELECT s.customer_unique_id, s.customer_state, s.total_orders,
       round(s.total, 2)::DOUBLE AS total_payment_value,
       (CASE WHEN (s.total) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((s.total) * 10000000000 AS HUGEINT)) * 100 + (nullif(s.cnt, 0)) * 10000000000) // (2 * (nullif(s.cnt, 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_payment_value,
       pp.preferred_payment_type,
       round(CAST(CAST(s.pct_inst AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_installment_usage,
       round(CAST(CAST(s.avg_inst AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_installments,
       d.last_order_date, d.first_order_date,
       date_diff('day', CAST(d.last_order_date AS DATE), CAST((SELECT d FROM newest) AS DATE))::INTEGER AS recency_days,
       CASE WHEN s.total_orders > 1 AND date_diff('day', CAST(d.first_order_date AS DATE), CAST(d.last_order_date AS DATE)) >= 30 * (s.total_orders - 1)
            THEN (CASE WHEN (s.total * 365 * (s.total_orders - 1)) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((s.total * 365 * (s.total_orders - 1)) * 10000000000 AS HUGEINT)) * 100 + (date_diff('day', CAST(d.first_order_date AS DATE), CAST(d.last_order_date AS DATE)) * s.cnt) * 10000000000) // (2 * (date_diff('day', CAST(d.first_order_date AS DATE), CAST(d.last_order_date AS DATE)) * s.cnt) * 10000000000)) / 100.0)::DOUBLE
            WHEN s.total_orders > 1 THEN (CASE WHEN (s.total * 365) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((s.total * 365) * 10000000000 AS HUGEINT)) * 100 + (30 * s.cnt) * 10000000000) // (2 * (30 * s.cnt) * 10000000000)) / 100.0)::DOUBLE
            ELSE (CASE WHEN (s.total * 365) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((s.total * 365) * 10000000000 AS HUGEINT)) * 100 + (180 * s.cnt) * 10000000000) // (2 * (180 * s.cnt) * 10000000000)) / 100.0)::DOUBLE END AS clv_estimate
FROM spend s
LEFT JOIN preferred_payment_type pp ON s.customer_unique_id = pp.customer_unique_id
LEFT JOIN dates d ON s.customer_unique_id = d.customer_unique_id
WHERE s.total >= (SELECT t FROM threshold)
