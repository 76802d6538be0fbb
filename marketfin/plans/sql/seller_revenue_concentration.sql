-- Sellers ranked by revenue, with revenue, order and running shares.
-- needs: clean_items
WITH sold AS (
    SELECT *, price::DECIMAL(38,10) + coalesce(freight_value, 0)::DECIMAL(38,10) AS amount
    FROM clean_items WHERE seller_id IS NOT NULL
), sellers AS (
    SELECT seller_id, sum(amount) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines
    FROM sold GROUP BY seller_id
)
SELECT seller_id, row_number() OVER by_revenue AS revenue_rank, revenue::DOUBLE AS total_revenue,
    orders AS total_orders, lines AS line_count,
    revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 AS revenue_pct,
    orders * 100.0::DOUBLE / (SELECT count(DISTINCT order_id) FROM sold) AS order_pct,
    (sum(revenue) OVER (by_revenue ROWS UNBOUNDED PRECEDING))::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 AS cumulative_revenue_pct
FROM sellers
WINDOW by_revenue AS (ORDER BY revenue DESC, seller_id)
