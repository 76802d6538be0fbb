-- Surplus rows per order id in raw orders and reviews.
-- needs:
SELECT 'orders' AS tbl, count(*) AS total, count(DISTINCT order_id) AS distinct_order_ids,
       count(*) - count(DISTINCT order_id) AS duplicates FROM raw_orders
UNION ALL
SELECT 'reviews', count(*), count(DISTINCT order_id), count(*) - count(DISTINCT order_id) FROM raw_order_reviews
