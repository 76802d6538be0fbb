-- Raw payment rows per raw payment type text.
-- needs:
SELECT payment_type, count(*) AS cnt FROM raw_order_payments GROUP BY payment_type ORDER BY cnt DESC, payment_type
