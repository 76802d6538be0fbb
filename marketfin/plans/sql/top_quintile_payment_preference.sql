-- Preferred payment types of the top fifth of spenders.
-- needs: mart_revenue_concentration
SELECT preferred_payment_type, count(*) AS customer_count,
       round(CAST(CAST(count(*) * 100.0 / sum(count(*)) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct,
       round(sum(total_payment_value::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue
FROM mart_revenue_concentration WHERE rank_pct <= 20
GROUP BY preferred_payment_type ORDER BY customer_count DESC
