-- Mean payment per bucket and its lift over single payments.
-- needs: mart_installment_impact
SELECT installment_bucket,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)) - CAST(CAST(b AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS lift_vs_single_payment,
       round(CAST(CAST((avg_payment_value::DECIMAL(38,10) - b::DECIMAL(38,10)) * 100 / nullif(b::DECIMAL(38,10), 0) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS lift_pct
FROM mart_installment_impact,
     (SELECT max(avg_payment_value) AS b FROM mart_installment_impact WHERE installment_bucket = '1')
ORDER BY avg_payment_value DESC
