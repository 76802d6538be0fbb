-- Payments by order status and type, every status included.
-- needs: fact_payments, fact_orders
SELECT o.order_status, f.payment_type, count(*) AS transaction_count,
       round(sum(f.payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_payment_value,
       (CASE WHEN (sum(f.payment_value::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(f.payment_value::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(f.payment_value), 0)) * 10000000000) // (2 * (nullif(count(f.payment_value), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_payment_value,
       sum(f.is_installment) AS installment_count,
       round(CAST(CAST(sum(f.is_installment) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_installment
FROM fact_payments f LEFT JOIN fact_orders o ON f.order_id = o.order_id
GROUP BY o.order_status, f.payment_type
