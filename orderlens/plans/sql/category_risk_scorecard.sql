SELECT product_category_name_english, count(*) AS Order_Count, sum(revenue_cents) / 100 AS Total_Revenue,
       avg(review_score) AS Avg_Review, 100 * avg(Is_Late) AS Late_Rate_Pct,
       avg(Is_Late) / (SELECT nullif(avg(Is_Late), 0) FROM fact) AS Late_Index
FROM fact
WHERE product_category_name_english IS NOT NULL
GROUP BY 1
