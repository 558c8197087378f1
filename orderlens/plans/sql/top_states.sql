SELECT customer_state, count(*) AS Order_Volume,
       round_even(100 * sum(review_score) / count(review_score), 0) / 100 AS Avg_Review,
       row_number() OVER (ORDER BY count(*) DESC, customer_state)::INT AS rank
FROM fact
WHERE customer_state IS NOT NULL
GROUP BY 1
QUALIFY rank <= 5
