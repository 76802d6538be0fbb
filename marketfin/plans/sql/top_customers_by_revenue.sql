-- The fifty best-ranked spenders.
-- needs: mart_revenue_concentration
SELECT revenue_rank, customer_unique_id, customer_state,
       round(CAST(CAST(total_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS total_spend,
       total_orders, preferred_payment_type,
       round(CAST(CAST(rank_pct AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS rank_pct,
       round(CAST(CAST(cumulative_revenue_pct AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS cumulative_revenue_pct
FROM mart_revenue_concentration WHERE revenue_rank <= 50 ORDER BY revenue_rank
