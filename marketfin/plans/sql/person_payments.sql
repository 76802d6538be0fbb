-- Payment fact rows with the paying person.
-- needs: fact_payments, dim_customer
SELECT f.*, d.customer_unique_id
FROM fact_payments f LEFT JOIN dim_customer d ON f.customer_id = d.customer_id
