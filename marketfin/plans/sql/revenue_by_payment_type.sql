-- Revenue per type, unrounded.
-- needs: mart_payment_summary
SELECT payment_type, sum(total_payment_value::DECIMAL(38,10))::DOUBLE AS total_revenue
FROM mart_payment_summary GROUP BY payment_type ORDER BY total_revenue DESC NULLS LAST, payment_type
