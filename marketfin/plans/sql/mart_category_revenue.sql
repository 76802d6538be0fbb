-- Orders, lines and revenue by product category and purchase month.
-- needs: clean_items, clean_orders, raw_products, raw_category_translation
WITH known_products AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_category_name ASC NULLS LAST) AS rn
    FROM raw_products
), english AS (
    SELECT product_category_name, min(product_category_name_english) AS category_english
    FROM raw_category_translation GROUP BY product_category_name
), lines AS (
    SELECT i.order_id, p.product_category_name, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
        i.price::DECIMAL(38,10) AS price, coalesce(i.freight_value, 0)::DECIMAL(38,10) AS freight
    FROM clean_items i
    LEFT JOIN known_products p ON i.product_id = p.product_id AND p.rn = 1
    LEFT JOIN clean_orders o ON i.order_id = o.order_id
)
SELECT l.product_category_name, l.purchase_month, e.category_english, count(DISTINCT l.order_id) AS total_orders,
    count(*) AS line_count, sum(price)::DOUBLE AS total_value, sum(freight)::DOUBLE AS total_freight,
    (sum(price) + sum(freight))::DOUBLE AS total_revenue
FROM lines l LEFT JOIN english e ON l.product_category_name = e.product_category_name
GROUP BY ALL
