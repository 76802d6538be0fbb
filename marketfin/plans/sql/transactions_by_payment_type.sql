-- Payment rows per type.
-- needs: mart_payment_summary
SELECT payment_type, sum(total_transactions)::BIGINT AS total_transactions
FROM mart_payment_summary GROUP BY payment_type ORDER BY total_transactions DESC, payment_type
