-- Columns, types and non-NULL counts of seven raw tables.
-- needs:
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 1 AS position, 'string' AS data_type, count(order_id) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, 2 AS position, 'string' AS data_type, count(customer_id) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, 3 AS position, 'string' AS data_type, count(order_status) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 4 AS position, 'string' AS data_type, count(order_purchase_timestamp) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, 5 AS position, 'string' AS data_type, count(order_approved_at) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 6 AS position, 'string' AS data_type, count(order_delivered_carrier_date) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 7 AS position, 'string' AS data_type, count(order_delivered_customer_date) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 8 AS position, 'string' AS data_type, count(order_estimated_delivery_date) AS non_null_count FROM raw_orders
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'order_id' AS column_name, 1 AS position, 'string' AS data_type, count(order_id) AS non_null_count FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_sequential' AS column_name, 2 AS position, 'string' AS data_type, count(payment_sequential) AS non_null_count FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_type' AS column_name, 3 AS position, 'string' AS data_type, count(payment_type) AS non_null_count FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_installments' AS column_name, 4 AS position, 'string' AS data_type, count(payment_installments) AS non_null_count FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_value' AS column_name, 5 AS position, 'string' AS data_type, count(payment_value) AS non_null_count FROM raw_order_payments
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, 1 AS position, 'string' AS data_type, count(order_id) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, 2 AS position, 'string' AS data_type, count(order_item_id) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, 3 AS position, 'string' AS data_type, count(product_id) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, 4 AS position, 'string' AS data_type, count(seller_id) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, 5 AS position, 'string' AS data_type, count(shipping_limit_date) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, 6 AS position, 'string' AS data_type, count(price) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, 7 AS position, 'string' AS data_type, count(freight_value) AS non_null_count FROM raw_order_items
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 1 AS position, 'string' AS data_type, count(customer_id) AS non_null_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_unique_id' AS column_name, 2 AS position, 'string' AS data_type, count(customer_unique_id) AS non_null_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 3 AS position, 'string' AS data_type, count(customer_zip_code_prefix) AS non_null_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, 4 AS position, 'string' AS data_type, count(customer_city) AS non_null_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, 5 AS position, 'string' AS data_type, count(customer_state) AS non_null_count FROM raw_customers
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_id' AS column_name, 1 AS position, 'string' AS data_type, count(review_id) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'order_id' AS column_name, 2 AS position, 'string' AS data_type, count(order_id) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_score' AS column_name, 3 AS position, 'string' AS data_type, count(review_score) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_comment_title' AS column_name, 4 AS position, 'string' AS data_type, count(review_comment_title) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_comment_message' AS column_name, 5 AS position, 'string' AS data_type, count(review_comment_message) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_creation_date' AS column_name, 6 AS position, 'string' AS data_type, count(review_creation_date) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 7 AS position, 'string' AS data_type, count(review_answer_timestamp) AS non_null_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 1 AS position, 'string' AS data_type, count(product_id) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, 2 AS position, 'string' AS data_type, count(product_category_name) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name_lenght' AS column_name, 3 AS position, 'string' AS data_type, count(product_name_lenght) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_description_lenght' AS column_name, 4 AS position, 'string' AS data_type, count(product_description_lenght) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, 5 AS position, 'string' AS data_type, count(product_photos_qty) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, 6 AS position, 'string' AS data_type, count(product_weight_g) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, 7 AS position, 'string' AS data_type, count(product_height_cm) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, 8 AS position, 'string' AS data_type, count(product_length_cm) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, 9 AS position, 'string' AS data_type, count(product_width_cm) AS non_null_count FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, 1 AS position, 'string' AS data_type, count(seller_id) AS non_null_count FROM raw_sellers
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 2 AS position, 'string' AS data_type, count(seller_zip_code_prefix) AS non_null_count FROM raw_sellers
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_city' AS column_name, 3 AS position, 'string' AS data_type, count(seller_city) AS non_null_count FROM raw_sellers
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_state' AS column_name, 4 AS position, 'string' AS data_type, count(seller_state) AS non_null_count FROM raw_sellers
