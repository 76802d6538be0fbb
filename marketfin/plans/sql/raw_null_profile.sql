-- NULL counts of key raw columns with each table's row count.
-- needs:
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS total FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count, count(*) AS total FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, count(*) - count(order_status) AS null_count, count(*) AS total FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) - count(order_purchase_timestamp) AS null_count, count(*) AS total FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) - count(order_delivered_customer_date) AS null_count, count(*) AS total FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) - count(order_estimated_delivery_date) AS null_count, count(*) AS total FROM raw_orders
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS total FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_type' AS column_name, count(*) - count(payment_type) AS null_count, count(*) AS total FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_value' AS column_name, count(*) - count(payment_value) AS null_count, count(*) AS total FROM raw_order_payments
UNION ALL
SELECT 'raw_order_payments' AS table_name, 'payment_installments' AS column_name, count(*) - count(payment_installments) AS null_count, count(*) AS total FROM raw_order_payments
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS total FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_score' AS column_name, count(*) - count(review_score) AS null_count, count(*) AS total FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) - count(review_comment_message) AS null_count, count(*) AS total FROM raw_order_reviews
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, count(*) - count(order_id) AS null_count, count(*) AS total FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, count(*) - count(product_id) AS null_count, count(*) AS total FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, count(*) - count(seller_id) AS null_count, count(*) AS total FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, count(*) - count(price) AS null_count, count(*) AS total FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, count(*) - count(freight_value) AS null_count, count(*) AS total FROM raw_order_items
