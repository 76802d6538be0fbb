-- Payment-method dimension numbered from 0 in text order.
-- needs: clean_payments
SELECT (row_number() OVER (ORDER BY payment_type) - 1)::INTEGER AS payment_method_id,
       payment_type,
       CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END AS is_installment_type
FROM (SELECT DISTINCT payment_type FROM clean_payments WHERE payment_type IS NOT NULL)
