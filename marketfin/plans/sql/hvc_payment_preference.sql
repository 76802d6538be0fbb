-- High-value customers per preferred payment type.
-- needs: mart_high_value_customers
SELECT preferred_payment_type, count(*) AS hvc_count,
       round(CAST(CAST(count(*) * 100.0 / sum(count(*)) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_of_hvcs,
       (CASE WHEN (sum(total_payment_value::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(total_payment_value::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(total_payment_value), 0)) * 10000000000) // (2 * (nullif(count(total_payment_value), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_spend,
       (CASE WHEN (sum(avg_installments::DECIMAL(38,10))) < 0 THEN -1 ELSE 1 END * ((2 * abs(CAST((sum(avg_installments::DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + (nullif(count(avg_installments), 0)) * 10000000000) // (2 * (nullif(count(avg_installments), 0)) * 10000000000)) / 100.0)::DOUBLE AS avg_installments
FROM mart_high_value_customers GROUP BY preferred_payment_type ORDER BY hvc_count DESC
