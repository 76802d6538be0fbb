-- Customer dimension.
-- needs: clean_customers
SELECT customer_id, customer_unique_id, customer_city, customer_state,
       customer_zip_code_prefix, lat, lng
FROM clean_customers
