SELECT product_category_name_english, count(*) AS Order_Count,
       count(*) FILTER (order_status = 'canceled') AS Canceled_Count,
       count(*) FILTER (order_status = 'unavailable') AS Unavailable_Count,
       round_even(10000 * count(*) FILTER (NOT is_sale) / count(*), 0) / 100 AS Cancel_Rate_Pct
FROM all_orders
GROUP BY 1
