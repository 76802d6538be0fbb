-- States below the unweighted mean of the mart rows' mean payments.
-- needs: mart_geo_payment
WITH s AS (
    SELECT customer_state, sum(total_transactions)::BIGINT AS total_transactions,
           round(sum(total_payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue,
           round(CAST(CAST(sum(total_payment_value::DECIMAL(38,10)) / sum(total_transactions) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value,
           sum(high_value_customer_count)::BIGINT AS hvc_count,
           round(CAST(CAST((sum(avg_lat::DECIMAL(38,18)) / count(avg_lat)) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS lat,
           round(CAST(CAST((sum(avg_lng::DECIMAL(38,18)) / count(avg_lng)) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS lng
    FROM mart_geo_payment GROUP BY customer_state
)
SELECT * FROM s
WHERE avg_payment_value < (SELECT sum(avg_payment_value::DECIMAL(38,10)) / count(avg_payment_value) FROM mart_geo_payment)
ORDER BY total_transactions DESC
