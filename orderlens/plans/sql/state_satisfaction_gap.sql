WITH reviewed AS (
    SELECT customer_state, review_score, avg(review_score) OVER () AS platform,
           avg(review_score) OVER (PARTITION BY Is_Late) AS expected
    FROM fact
    WHERE customer_state IS NOT NULL AND Is_Late IS NOT NULL AND review_score IS NOT NULL
)
SELECT customer_state, count(*) AS n_orders, avg(review_score) AS avg_review, avg(review_score - platform) AS gap,
       avg(expected - platform) AS lateness_gap, avg(review_score - expected) AS other_gap
FROM reviewed
GROUP BY 1
