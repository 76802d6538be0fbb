-- Payments by status and type, unfiltered.
-- needs: mart_revenue_leakage
SELECT order_status, payment_type, transaction_count,
       round(CAST(CAST(total_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS lost_or_at_risk_revenue,
       round(CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_order_value,
       installment_count,
       round(CAST(CAST(pct_installment AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_installment
FROM mart_revenue_leakage ORDER BY order_status, lost_or_at_risk_revenue DESC
