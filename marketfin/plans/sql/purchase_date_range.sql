-- Earliest and latest raw purchase timestamp text.
-- needs:
SELECT min(order_purchase_timestamp) AS earliest, max(order_purchase_timestamp) AS latest FROM raw_orders
