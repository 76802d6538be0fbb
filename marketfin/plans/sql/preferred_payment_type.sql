-- Each person's most frequent payment type, ties to the alphabetically first.
-- needs: person_payments
SELECT customer_unique_id, payment_type AS preferred_payment_type
FROM (
    SELECT customer_unique_id, payment_type,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, payment_type) AS r
    FROM person_payments WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id, payment_type)
WHERE r = 1
