-- Payment value distribution per type with exact lower percentiles.
-- needs: fact_payments
WITH ranked AS (
    SELECT payment_type, payment_value,
           row_number() OVER (PARTITION BY payment_type ORDER BY payment_value) AS r,
           count(*) OVER (PARTITION BY payment_type) AS n
    FROM fact_payments WHERE payment_value IS NOT NULL
), pct AS (
    SELECT payment_type,
        max(CASE WHEN r = ceil(n * 0.10) THEN payment_value END) AS p10,
        max(CASE WHEN r = ceil(n * 0.25) THEN payment_value END) AS p25,
        max(CASE WHEN r = ceil(n * 0.50) THEN payment_value END) AS p50,
        max(CASE WHEN r = ceil(n * 0.75) THEN payment_value END) AS p75,
        max(CASE WHEN r = ceil(n * 0.90) THEN payment_value END) AS p90
    FROM ranked GROUP BY payment_type
), stats AS (
    SELECT payment_type, count(payment_value) AS transaction_count,
           (sum(payment_value::DECIMAL(38,10)) / count(payment_value)) AS mean, stddev_samp(payment_value) AS sd,
           max(payment_value) AS mx, min(payment_value) AS mn
    FROM fact_payments GROUP BY payment_type
)
SELECT s.payment_type, s.transaction_count,
       round(CAST(CAST(s.mean AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS mean_payment_value,
       round(CAST(CAST(s.sd AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS stddev_payment_value,
       round(CAST(CAST(p.p10 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p10,
       round(CAST(CAST(p.p25 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p25,
       round(CAST(CAST(p.p50 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p50_median,
       round(CAST(CAST(p.p75 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p75,
       round(CAST(CAST(p.p90 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p90,
       round(CAST(CAST(s.mx AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS max_payment_value,
       round(CAST(CAST(s.mn AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS min_payment_value
FROM stats s LEFT JOIN pct p ON s.payment_type = p.payment_type
