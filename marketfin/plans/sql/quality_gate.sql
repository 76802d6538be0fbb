-- The 27 raw-layer quality rules with the default minimum of one row per table.
-- needs:
WITH counts AS (
    SELECT 'raw_orders' AS t, count(*) AS n FROM raw_orders
    UNION ALL SELECT 'raw_order_payments', count(*) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_geolocation', count(*) FROM raw_geolocation
    UNION ALL SELECT 'raw_order_reviews', count(*) FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'raw_sellers', count(*) FROM raw_sellers
    UNION ALL SELECT 'raw_category_translation', count(*) FROM raw_category_translation
), rules AS (
    SELECT 'row_count' AS check_name, t AS table_name, NULL AS column_name, n::DOUBLE AS observed,
           1.0 AS threshold, 'error' AS severity FROM counts
    UNION ALL SELECT 'null_rate', 'raw_orders', 'order_id', (count(*) - count(order_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_orders
    UNION ALL SELECT 'null_rate', 'raw_order_payments', 'order_id', (count(*) - count(order_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_order_payments
    UNION ALL SELECT 'null_rate', 'raw_order_items', 'order_id', (count(*) - count(order_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_order_items
    UNION ALL SELECT 'null_rate', 'raw_orders', 'customer_id', (count(*) - count(customer_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_orders
    UNION ALL SELECT 'null_rate', 'raw_customers', 'customer_id', (count(*) - count(customer_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_customers
    UNION ALL SELECT 'null_rate', 'raw_order_payments', 'payment_value', (count(*) - count(payment_value)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_order_payments
    UNION ALL SELECT 'null_rate', 'raw_order_items', 'price', (count(*) - count(price)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_order_items
    UNION ALL SELECT 'null_rate', 'raw_sellers', 'seller_id', (count(*) - count(seller_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_sellers
    UNION ALL SELECT 'null_rate', 'raw_products', 'product_id', (count(*) - count(product_id)) / nullif(count(*), 0), 0.0, 'warning' FROM raw_products
    UNION ALL SELECT 'duplicates', 'raw_orders', 'order_id', (count(*) - count(DISTINCT order_id))::DOUBLE, 0.0, 'warning' FROM raw_orders
    UNION ALL SELECT 'duplicates', 'raw_order_payments', 'order_id', (count(*) - count(DISTINCT order_id))::DOUBLE, 0.0, 'warning' FROM raw_order_payments
    UNION ALL SELECT 'duplicates', 'raw_order_items', 'order_id', (count(*) - count(DISTINCT order_id))::DOUBLE, 0.0, 'warning' FROM raw_order_items
    UNION ALL SELECT 'duplicates', 'raw_customers', 'customer_id', (count(*) - count(DISTINCT customer_id))::DOUBLE, 0.0, 'warning' FROM raw_customers
    UNION ALL SELECT 'valid_values', 'raw_order_reviews', 'review_score',
        count(*) FILTER (WHERE review_score IS NOT NULL AND review_score NOT IN ('1', '2', '3', '4', '5'))::DOUBLE, 0.0, 'warning' FROM raw_order_reviews
    UNION ALL SELECT 'valid_values', 'raw_order_payments', 'payment_type',
        count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'))::DOUBLE, 0.0, 'warning' FROM raw_order_payments
    UNION ALL SELECT 'valid_values', 'raw_orders', 'order_status',
        count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))::DOUBLE, 0.0, 'warning' FROM raw_orders
    UNION ALL SELECT 'orphans', 'raw_order_items', 'order_id', count(*)::DOUBLE, 0.0, 'warning'
        FROM raw_order_items i WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
    UNION ALL SELECT 'orphans', 'raw_order_payments', 'order_id', count(*)::DOUBLE, 0.0, 'warning'
        FROM raw_order_payments p WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = p.order_id)
)
SELECT check_name, table_name, column_name, observed, threshold, severity,
       CASE WHEN check_name = 'row_count' THEN observed >= threshold
            ELSE observed IS NULL OR observed <= threshold END AS passed
FROM rules
