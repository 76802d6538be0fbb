-- What was sold, falls due and stays open per month, with one row per due part.
-- needs: clean_payments, clean_orders
WITH sold AS (
    SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, greatest(coalesce(p.payment_installments, 1), 1) AS n,
        p.payment_value::DECIMAL(38,10) AS value
    FROM clean_payments p LEFT JOIN clean_orders o USING (order_id) WHERE p.payment_value IS NOT NULL
), cut AS (
    SELECT *, (trunc(value * 100)::HUGEINT // n)::DECIMAL(28,0) / 100 AS part FROM sold
), parts AS (
    SELECT month + to_months(i::INTEGER) AS month, CASE WHEN i = 0 THEN value - (n - 1) * part::DECIMAL(28,2) ELSE part::DECIMAL(28,2) END AS due
    FROM cut, unnest(range(n)) AS t(i) WHERE month IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month) + to_months(24), INTERVAL 1 MONTH)) AS month FROM sold
), months AS (
    SELECT c.month, coalesce((SELECT sum(value) FROM sold s WHERE s.month = c.month), 0) AS sold_value,
        (SELECT count(*) FROM parts p WHERE p.month = c.month) AS due_count,
        coalesce((SELECT sum(due) FROM parts p WHERE p.month = c.month), 0) AS due_value
    FROM calendar c
)
SELECT strftime(month, '%Y-%m') AS month, sold_value::DOUBLE AS sold_value, due_count, due_value::DOUBLE AS due_value,
    (sum(sold_value - due_value) OVER (ORDER BY month))::DOUBLE AS open_value
FROM months
UNION ALL
SELECT NULL, sum(value)::DOUBLE, count(*), sum(value)::DOUBLE, 0 FROM sold WHERE month IS NULL HAVING count(*) > 0
