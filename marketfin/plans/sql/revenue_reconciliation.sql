-- Payment revenue restated by five marts against the payment fact.
-- needs: fact_payments, person_payments, mart_payment_summary, mart_geo_payment, mart_installment_impact, mart_revenue_leakage, mart_revenue_concentration
WITH expected AS (
    SELECT sum(payment_value::DECIMAL(38,10))::DOUBLE AS all_rev FROM fact_payments
), expected_persons AS (
    SELECT sum(payment_value::DECIMAL(38,10))::DOUBLE AS person_rev FROM person_payments WHERE customer_unique_id IS NOT NULL
), marts AS (
    SELECT 'payment_summary' AS source, sum(total_payment_value::DECIMAL(38,10))::DOUBLE AS mart_revenue, count(*) AS rows FROM mart_payment_summary
    UNION ALL SELECT 'geo_payment', sum(total_payment_value::DECIMAL(38,10))::DOUBLE, count(*) FROM mart_geo_payment
    UNION ALL SELECT 'installment_impact', sum(total_revenue::DECIMAL(38,10))::DOUBLE, count(*) FROM mart_installment_impact
    UNION ALL SELECT 'revenue_leakage', sum(total_payment_value::DECIMAL(38,10))::DOUBLE, count(*) FROM mart_revenue_leakage
    UNION ALL SELECT 'revenue_concentration', sum(total_payment_value::DECIMAL(38,10))::DOUBLE, count(*) FROM mart_revenue_concentration
)
SELECT m.source, m.mart_revenue,
       CASE WHEN m.source = 'revenue_concentration' THEN (SELECT person_rev FROM expected_persons)
            ELSE (SELECT all_rev FROM expected) END AS expected_revenue,
       m.rows,
       abs(m.mart_revenue - CASE WHEN m.source = 'revenue_concentration' THEN (SELECT person_rev FROM expected_persons)
                                 ELSE (SELECT all_rev FROM expected) END)
           <= 0.005 * m.rows + 1e-6 * abs(CASE WHEN m.source = 'revenue_concentration' THEN (SELECT person_rev FROM expected_persons)
                                               ELSE (SELECT all_rev FROM expected) END) AS agrees
FROM marts m
