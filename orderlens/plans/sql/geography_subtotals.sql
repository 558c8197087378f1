SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       customer_state, customer_city, count(*) AS Order_Count, coalesce(sum(revenue_cents), 0) / 100 AS Total_Revenue
FROM fact
GROUP BY ROLLUP (customer_state, customer_city)
