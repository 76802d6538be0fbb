-- Freight, goods value and delivery days from seller state to customer state.
-- needs: clean_items, clean_orders, clean_customers, raw_sellers
WITH known_sellers AS (
    SELECT *, row_number() OVER (
        PARTITION BY seller_id
        ORDER BY seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST, seller_state ASC NULLS LAST) AS rn
    FROM raw_sellers
), lines AS (
    SELECT i.order_id, s.seller_state, c.customer_state, i.price, i.freight_value, o.days_to_deliver_actual AS days
    FROM clean_items i
    LEFT JOIN known_sellers s ON i.seller_id = s.seller_id AND s.rn = 1
    LEFT JOIN clean_orders o ON i.order_id = o.order_id
    LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
), route_days AS (
    SELECT seller_state, customer_state, avg(days) AS avg_delivery_days
    FROM (SELECT DISTINCT seller_state, customer_state, order_id, days FROM lines) GROUP BY ALL
), routes AS (
    SELECT seller_state, customer_state, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
        sum(price::DECIMAL(38,10))::DOUBLE AS total_value,
        sum(coalesce(freight_value, 0)::DECIMAL(38,10))::DOUBLE AS total_freight
    FROM lines GROUP BY ALL
)
SELECT r.*, total_freight / total_value * 100 AS freight_pct, d.avg_delivery_days
FROM routes r JOIN route_days d ON r.seller_state IS NOT DISTINCT FROM d.seller_state
    AND r.customer_state IS NOT DISTINCT FROM d.customer_state
