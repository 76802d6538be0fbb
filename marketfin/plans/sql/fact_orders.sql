-- Order fact.
-- needs: clean_orders, order_item_totals
SELECT o.order_id, o.customer_id, strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m-%d') AS date_id,
       o.order_status, t.total_order_value, t.total_freight, t.total_order_revenue, t.item_count,
       o.days_to_deliver_actual, o.days_to_deliver_estimated, o.delivery_delay_days,
       o.is_delivered, o.is_late
FROM clean_orders o LEFT JOIN order_item_totals t USING (order_id)
