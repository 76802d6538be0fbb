-- Cleaned order lines: first row per (order, line), positive parsed price.
-- needs: raw_order_items
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY product_id ASC NULLS LAST, seller_id ASC NULLS LAST,
                 shipping_limit_date ASC NULLS LAST, price ASC NULLS LAST,
                 freight_value ASC NULLS LAST) AS rn
    FROM raw_order_items
), typed AS (
    SELECT order_id,
        CASE WHEN regexp_full_match(trim(order_item_id), '[+-]?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(trim(order_item_id), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS order_item_id,
        product_id, seller_id,
        CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
             THEN TRY_CAST(TRY_CAST(shipping_limit_date AS TIMESTAMPTZ) AS TIMESTAMP) END AS shipping_limit_date,
        CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(freight_value) AS DOUBLE) END AS freight_value
    FROM ranked WHERE rn = 1
)
SELECT *,
    (price::DECIMAL(38,10) + freight_value::DECIMAL(38,10))::DOUBLE AS line_total,
    freight_value / price AS freight_ratio
FROM typed
WHERE order_id IS NOT NULL AND order_id <> '' AND price > 0
