-- Monthly transactions per type.
-- needs: mart_payment_summary
SELECT CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       payment_type, sum(total_transactions)::BIGINT AS total_transactions
FROM mart_payment_summary GROUP BY year, month, payment_type ORDER BY year, month, payment_type
