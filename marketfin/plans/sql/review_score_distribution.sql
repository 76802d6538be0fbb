-- Raw review rows per raw score text.
-- needs:
SELECT review_score, count(*) AS cnt FROM raw_order_reviews GROUP BY review_score ORDER BY review_score NULLS FIRST
