-- Revenue tied to canceled and unavailable orders.
-- needs: mart_revenue_leakage
SELECT sum(CASE WHEN order_status IN ('canceled', 'unavailable') THEN total_payment_value::DECIMAL(38,10) END)::DOUBLE AS total_lost_revenue,
       sum(CASE WHEN order_status IN ('canceled', 'unavailable') THEN transaction_count END)::BIGINT AS cancelled_transactions,
       round(CAST(CAST((sum(CASE WHEN order_status IN ('canceled', 'unavailable') THEN avg_payment_value::DECIMAL(38,10) END) / count(CASE WHEN order_status IN ('canceled', 'unavailable') THEN avg_payment_value END)) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_cancelled_order_value,
       round(CAST(CAST(sum(CASE WHEN order_status IN ('canceled', 'unavailable') THEN total_payment_value::DECIMAL(38,10) END) * 100
             / sum(total_payment_value::DECIMAL(38,10)) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_of_all_revenue
FROM mart_revenue_leakage
