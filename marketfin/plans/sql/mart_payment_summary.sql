-- Monthly payment mix by type and installment bucket.
-- needs: fact_payments, dim_date
SELECT f.payment_type, f.installment_bucket, d.year, d.month, d.month_name,
       count(*) AS total_transactions,
       sum(f.payment_value::DECIMAL(38,10))::DOUBLE AS total_payment_value,
       (sum(f.payment_value::DECIMAL(38,10)) / count(f.payment_value))::DOUBLE AS avg_payment_value,
       max(f.payment_value) AS max_payment_value,
       sum(f.is_installment) AS total_installment_users,
       round(CAST(CAST(sum(f.is_installment) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_installment
FROM fact_payments f LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY f.payment_type, f.installment_bucket, d.year, d.month, d.month_name
