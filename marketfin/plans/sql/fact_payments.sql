-- Payment fact: every cleaned payment with order, date, order total with freight and place.
-- needs: clean_payments, clean_orders, order_item_totals, clean_customers
SELECT p.order_id, o.customer_id,
       strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m-%d') AS date_id,
       p.payment_type, p.payment_sequential, p.payment_installments, p.payment_value,
       p.is_installment, p.installment_bucket, p.is_high_value_payment,
       t.total_order_revenue AS total_order_value,
       c.customer_state, c.lat, c.lng
FROM clean_payments p
LEFT JOIN clean_orders o ON p.order_id = o.order_id
LEFT JOIN order_item_totals t ON p.order_id = t.order_id
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
