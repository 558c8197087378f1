SELECT Is_Late, avg(review_score) AS Avg_Review_Score, count(*) AS "Count",
       if(Is_Late = 1, 'Late', 'On-Time') AS Is_Late_Label
FROM fact
WHERE Is_Late IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1
