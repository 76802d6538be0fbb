-- Per state revenue, mean payment, high-value counts and mean coordinates.
-- needs: mart_geo_payment
SELECT customer_state, sum(total_transactions)::BIGINT AS total_transactions,
       round(sum(total_payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue,
       round(CAST(CAST(sum(total_payment_value::DECIMAL(38,10)) / sum(total_transactions) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value,
       sum(high_value_customer_count)::BIGINT AS total_hvc_count,
       round(CAST(CAST((sum(pct_high_value::DECIMAL(38,18)) / count(pct_high_value)) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_pct_high_value,
       round(CAST(CAST((sum(avg_lat::DECIMAL(38,18)) / count(avg_lat)) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS avg_lat,
       round(CAST(CAST((sum(avg_lng::DECIMAL(38,18)) / count(avg_lng)) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS avg_lng
FROM mart_geo_payment GROUP BY customer_state ORDER BY total_revenue DESC
