-- Mean credit-card payment per installment bucket.
-- needs: mart_payment_summary
SELECT installment_bucket,
       round(CAST(CAST(sum(total_payment_value::DECIMAL(38,10)) / nullif(sum(total_transactions), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value
FROM mart_payment_summary WHERE payment_type = 'credit_card'
GROUP BY installment_bucket
ORDER BY CASE installment_bucket WHEN '1' THEN 0 WHEN '2-3' THEN 1 WHEN '4-6' THEN 2 WHEN '7-12' THEN 3 WHEN '12+' THEN 4 ELSE 5 END
