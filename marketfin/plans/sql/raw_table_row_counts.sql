-- Row count of each raw table.
-- needs:
SELECT 'raw_orders' AS tbl, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'raw_order_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_geolocation', count(*) FROM raw_geolocation
UNION ALL SELECT 'raw_order_reviews', count(*) FROM raw_order_reviews
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'raw_sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'raw_category_translation', count(*) FROM raw_category_translation
