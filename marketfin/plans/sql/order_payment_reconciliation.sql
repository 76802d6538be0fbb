-- What each order was billed and what was paid for it.
-- needs: clean_orders, clean_items, clean_payments
WITH billed AS (
    SELECT order_id, sum(price::DECIMAL(38,10) + coalesce(freight_value, 0)::DECIMAL(38,10)) AS billed
    FROM clean_items GROUP BY order_id
), paid AS (
    SELECT order_id, sum(payment_value::DECIMAL(38,10)) AS paid FROM clean_payments GROUP BY order_id
), sides AS (
    SELECT order_id, o.order_status, b.billed, p.paid, coalesce(p.paid, 0) - coalesce(b.billed, 0) AS difference
    FROM clean_orders o FULL JOIN billed b USING (order_id) FULL JOIN paid p USING (order_id)
)
SELECT order_id, order_status, billed::DOUBLE AS billed, paid::DOUBLE AS paid, difference::DOUBLE AS difference,
    CASE WHEN order_status IS NULL THEN 'unknown order' WHEN billed IS NULL THEN 'not billed'
         WHEN paid IS NULL THEN 'not paid' WHEN difference = 0 THEN 'balanced'
         WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM sides
