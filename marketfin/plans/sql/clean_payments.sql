-- Cleaned payments: first row per (order, sequence), known types, parsed numbers,
-- installment features and the flag against the exact lower 75th percentile.
-- needs: raw_order_payments
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, payment_sequential
        ORDER BY payment_type ASC NULLS LAST, payment_installments ASC NULLS LAST,
                 payment_value ASC NULLS LAST) AS rn
    FROM raw_order_payments
), typed AS (
    SELECT order_id,
        CASE WHEN regexp_full_match(trim(payment_sequential), '[+-]?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(trim(payment_sequential), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS payment_sequential,
        payment_type,
        CASE WHEN regexp_full_match(trim(payment_installments), '[+-]?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(trim(payment_installments), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS payment_installments,
        CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(payment_value) AS DOUBLE) END AS payment_value
    FROM ranked
    WHERE rn = 1 AND order_id IS NOT NULL AND order_id <> ''
      AND payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
), ordered AS (
    SELECT payment_value AS v, row_number() OVER (ORDER BY payment_value) AS r,
           count(*) OVER () AS n
    FROM typed WHERE payment_value IS NOT NULL
), threshold AS (
    SELECT max(v) AS t FROM ordered WHERE r = ceil(n * 0.75)
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
    CASE WHEN payment_installments > 1 THEN 1 ELSE 0 END AS is_installment,
    CASE WHEN payment_installments = 1 THEN '1'
         WHEN payment_installments <= 3 THEN '2-3'
         WHEN payment_installments <= 6 THEN '4-6'
         WHEN payment_installments <= 12 THEN '7-12'
         ELSE '12+' END AS installment_bucket,
    CASE WHEN payment_value >= (SELECT t FROM threshold) THEN 1 ELSE 0 END AS is_high_value_payment
FROM typed
