-- Cleaned reviews: first row per (review, order), scores 1 to 5.
-- needs: raw_order_reviews
WITH ranked_reviews AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id, order_id
        ORDER BY review_score ASC NULLS LAST, review_comment_title ASC NULLS LAST,
                 review_comment_message ASC NULLS LAST, review_creation_date ASC NULLS LAST,
                 review_answer_timestamp ASC NULLS LAST) AS rn
    FROM raw_order_reviews
)
SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
    review_comment_title, review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
         THEN TRY_CAST(TRY_CAST(review_creation_date AS TIMESTAMPTZ) AS TIMESTAMP) END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?')
         THEN TRY_CAST(TRY_CAST(review_answer_timestamp AS TIMESTAMPTZ) AS TIMESTAMP) END AS review_answer_timestamp
FROM ranked_reviews
WHERE rn = 1 AND order_id <> '' AND review_score IN ('1', '2', '3', '4', '5')
