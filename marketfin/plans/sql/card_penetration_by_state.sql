-- Credit-card share of transactions and card revenue per state.
-- needs: mart_geo_payment
SELECT customer_state,
       sum(CASE WHEN payment_type = 'credit_card' THEN total_transactions ELSE 0 END)::BIGINT AS cc_transactions,
       sum(total_transactions)::BIGINT AS all_transactions,
       round(CAST(CAST(sum(CASE WHEN payment_type = 'credit_card' THEN total_transactions ELSE 0 END) * 100.0
             / sum(total_transactions) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS cc_penetration_pct,
       round(coalesce(sum(CASE WHEN payment_type = 'credit_card' THEN total_payment_value::DECIMAL(38,10) END), 0), 2)::DOUBLE AS cc_revenue
FROM mart_geo_payment GROUP BY customer_state ORDER BY cc_penetration_pct DESC
