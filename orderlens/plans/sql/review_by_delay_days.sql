SELECT Days_Early_Or_Late, count(*) AS n_orders, avg(review_score) AS avg_review,
       100 * count(*) FILTER (review_score <= 2) / count(*) AS negative_pct
FROM fact
WHERE Days_Early_Or_Late IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1
