-- Credit-card revenue per installment bucket.
-- needs: mart_payment_summary
SELECT installment_bucket, sum(total_payment_value::DECIMAL(38,10))::DOUBLE AS total_revenue
FROM mart_payment_summary WHERE payment_type = 'credit_card'
GROUP BY installment_bucket
ORDER BY CASE installment_bucket WHEN '1' THEN 0 WHEN '2-3' THEN 1 WHEN '4-6' THEN 2 WHEN '7-12' THEN 3 WHEN '12+' THEN 4 ELSE 5 END
