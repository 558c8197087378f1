SELECT count(*) AS Order_Count, min(Period) AS First_Period, max(Period) AS Last_Period,
       round_even(10000 * sum(1 - Is_Late) / count(Is_Late), 0) / 100 AS OnTime_Rate,
       round_even(100 * sum(review_score) / count(review_score), 0) / 100 AS Avg_Review,
       coalesce(sum(revenue_cents), 0) / 100 AS Total_Revenue,
       (SELECT product_category_name_english FROM ($revenue_by_category) WHERE rank = 1) AS Top_Category
FROM fact
