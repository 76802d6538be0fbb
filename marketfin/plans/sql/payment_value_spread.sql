-- Per type count, mean, deviation and quartiles.
-- needs: mart_payment_distribution
SELECT payment_type, transaction_count,
       round(CAST(CAST(mean_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS mean_aov,
       round(CAST(CAST(stddev_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS stddev,
       round(CAST(CAST(p25 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p25,
       round(CAST(CAST(p50_median AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS median,
       round(CAST(CAST(p75 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p75,
       round(CAST(CAST(p75 AS VARCHAR) AS DECIMAL(38,18)) - CAST(CAST(p25 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS iqr,
       round(CAST(CAST(p90 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS p90
FROM mart_payment_distribution ORDER BY mean_aov DESC
