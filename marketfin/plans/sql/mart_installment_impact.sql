-- Payment size, order value and revenue share by installment bucket.
-- needs: fact_payments, fact_orders
WITH joined AS (
    SELECT f.installment_bucket, f.payment_value, f.payment_installments, o.total_order_value
    FROM fact_payments f LEFT JOIN fact_orders o ON f.order_id = o.order_id
), agg AS (
    SELECT installment_bucket, count(*) AS total_transactions,
           (sum(payment_value::DECIMAL(38,10)) / count(payment_value)) AS mean_value,
           (sum(total_order_value::DECIMAL(38,10)) / count(total_order_value)) AS mean_order,
           avg(payment_installments) AS mean_inst,
           sum(payment_value::DECIMAL(38,10)) AS revenue
    FROM joined GROUP BY installment_bucket
)
SELECT installment_bucket, total_transactions,
       round(CAST(CAST(mean_value AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_payment_value,
       round(CAST(CAST(mean_order AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_order_value,
       round(CAST(CAST(mean_inst AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_installments,
       round(revenue, 2)::DOUBLE AS total_revenue,
       round(CAST(CAST(round(revenue, 2) * 100.0 / sum(revenue) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS pct_of_total_revenue
FROM agg
