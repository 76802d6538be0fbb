-- Raw order rows whose id has no raw order line.
-- needs:
SELECT count(*) AS orders_without_items FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
