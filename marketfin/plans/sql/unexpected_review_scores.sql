-- The twenty most frequent review scores outside 1 to 5.
-- needs:
SELECT review_score, count(*) AS cnt FROM raw_order_reviews
WHERE review_score IS NOT NULL AND review_score NOT IN ('1', '2', '3', '4', '5')
GROUP BY review_score ORDER BY cnt DESC, review_score LIMIT 20
