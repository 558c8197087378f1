SELECT chart,
       coalesce(Purchase_Year::VARCHAR, '(blank)') AS Purchase_Year,
       coalesce(nullif(customer_state, '(all)'), '(blank)') AS customer_state,
       coalesce(nullif(payment_type, '(all)'), '(blank)') AS payment_type,
       coalesce(Delivery_Speed_Bucket, '(blank)') AS Delivery_Speed_Bucket,
       if(chart = 'revenue_trend', Period, '(all)') AS Period,
       count(*) AS Order_Count, coalesce(sum(revenue_cents), 0) / 100 AS Total_Revenue
FROM (SELECT *, unnest(['revenue_trend', 'orders_by_state']) AS chart FROM fact) AS charted
WHERE chart = 'orders_by_state' OR charted.Period NOTNULL
GROUP BY 1, 2, 3, 4, 5, 6
