-- Delivered orders and their mean review score by whole days late.
-- needs: fact_orders, clean_reviews
SELECT CAST(ceil(o.delivery_delay_days) AS INTEGER) AS days_late,
    CASE WHEN ceil(o.delivery_delay_days) >= 1 THEN 1 ELSE 0 END AS is_late,
    count(DISTINCT o.order_id) AS delivered_orders, count(DISTINCT r.order_id) AS reviewed_orders,
    count(r.order_id) AS reviews, avg(r.review_score) AS avg_review_score
FROM fact_orders o LEFT JOIN clean_reviews r ON o.order_id = r.order_id
WHERE o.is_delivered = 1
GROUP BY 1, 2
