-- Per order: Σ price, Σ freight and line count of the cleaned lines.
-- needs: clean_items
SELECT order_id,
       sum(price::DECIMAL(38,10))::DOUBLE AS total_order_value,
       sum(freight_value::DECIMAL(38,10))::DOUBLE AS total_freight,
       (sum(price::DECIMAL(38,10)) + sum(freight_value::DECIMAL(38,10)))::DOUBLE AS total_order_revenue,
       count(*)::INTEGER AS item_count
FROM clean_items GROUP BY order_id
