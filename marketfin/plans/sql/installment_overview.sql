-- All installment buckets.
-- needs: mart_installment_impact
SELECT installment_bucket, total_transactions,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value,
       round(CAST(CAST(avg_order_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_order_value,
       round(CAST(CAST(avg_installments AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_installments,
       round(CAST(CAST(total_revenue AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_revenue,
       round(CAST(CAST(pct_of_total_revenue AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_of_total_revenue
FROM mart_installment_impact ORDER BY avg_payment_value DESC
