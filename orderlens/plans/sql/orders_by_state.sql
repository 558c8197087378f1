SELECT customer_state, count(*) AS Order_Count, 100 * count(*) / (SELECT count(*) FROM fact) AS Share_Pct
FROM fact
WHERE customer_state IS NOT NULL
GROUP BY 1
