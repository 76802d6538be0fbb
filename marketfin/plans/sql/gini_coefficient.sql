-- Gini index of (person, state) spend.
-- needs: mart_revenue_concentration
SELECT round(CAST(CAST(2 * sum((total_customers - revenue_rank + 0.5) * total_payment_value::DECIMAL(38,10))
             / nullif(max(total_customers) * sum(total_payment_value::DECIMAL(38,10)), 0) - 1 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS gini_coefficient
FROM mart_revenue_concentration
