-- Raw order rows whose id has no raw payment.
-- needs:
SELECT count(*) AS orders_without_payments FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_payments p WHERE p.order_id = o.order_id)
