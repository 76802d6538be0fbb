-- Cleaned customers: first row per customer id, with zip-prefix coordinates.
-- needs: raw_customers, zip_centroids
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
                 customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
    FROM raw_customers
)
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, z.lat, z.lng
FROM ranked c LEFT JOIN zip_centroids z ON c.customer_zip_code_prefix = z.zip_code_prefix
WHERE c.rn = 1 AND c.customer_id IS NOT NULL AND c.customer_id <> ''
