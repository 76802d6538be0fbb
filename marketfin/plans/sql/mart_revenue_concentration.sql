-- Every (person, state) spender ranked by spend with running totals.
-- needs: person_payments, preferred_payment_type
WITH spend AS (
    SELECT customer_unique_id, customer_state,
           sum(payment_value::DECIMAL(38,10)) AS spend,
           count(DISTINCT order_id) AS total_orders
    FROM person_payments WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id, customer_state
), ranked AS (
    SELECT *,
        row_number() OVER w AS revenue_rank,
        count(*) OVER () AS total_customers,
        sum(spend) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(spend) OVER () AS total
    FROM spend
    WINDOW w AS (ORDER BY spend DESC NULLS LAST, customer_unique_id ASC, customer_state ASC NULLS FIRST)
)
SELECT r.customer_unique_id, r.customer_state, r.spend::DOUBLE AS total_payment_value,
       r.revenue_rank, r.total_customers,
       round(CAST(CAST(r.revenue_rank * 100.0 / r.total_customers AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS rank_pct,
       r.cum::DOUBLE AS cumulative_revenue, r.total::DOUBLE AS total_revenue,
       round(CAST(CAST(r.cum * 100.0 / nullif(r.total, 0) AS VARCHAR) AS DECIMAL(38,18)), 4)::DOUBLE AS cumulative_revenue_pct,
       p.preferred_payment_type, r.total_orders
FROM ranked r LEFT JOIN preferred_payment_type p ON r.customer_unique_id = p.customer_unique_id
