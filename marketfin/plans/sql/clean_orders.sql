-- Cleaned orders: first row per order id, valid statuses, ISO-8601 UTC timestamps.
-- needs: raw_orders
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                 order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
                 order_delivered_carrier_date ASC NULLS LAST,
                 order_delivered_customer_date ASC NULLS LAST,
                 order_estimated_delivery_date ASC NULLS LAST) AS rn
    FROM raw_orders
), valid AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND order_id IS NOT NULL AND order_id <> ''
      AND order_status IN ('delivered', 'shipped', 'canceled', 'unavailable',
                           'invoiced', 'processing', 'created', 'approved')
), typed AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
             THEN TRY_CAST(TRY_CAST(order_purchase_timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS order_purchase_timestamp,
        CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
             THEN TRY_CAST(TRY_CAST(order_approved_at AS TIMESTAMPTZ) AS TIMESTAMP) END AS order_approved_at,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
             THEN TRY_CAST(TRY_CAST(order_delivered_carrier_date AS TIMESTAMPTZ) AS TIMESTAMP) END AS order_delivered_carrier_date,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
             THEN TRY_CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMPTZ) AS TIMESTAMP) END AS order_delivered_customer_date,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
             THEN TRY_CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMPTZ) AS TIMESTAMP) END AS order_estimated_delivery_date
    FROM valid
)
SELECT *,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS days_to_deliver_actual,
    (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS days_to_deliver_estimated,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delivery_delay_days,
    CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
    CASE WHEN (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) > 0 THEN 1 ELSE 0 END AS is_late
FROM typed
