-- Raw order rows per raw status text.
-- needs:
SELECT order_status, count(*) AS cnt FROM raw_orders GROUP BY order_status ORDER BY cnt DESC, order_status
