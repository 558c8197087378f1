WITH selected AS (
    SELECT * REPLACE (
               if(pattern & 1 = 0, coalesce(Purchase_Year::VARCHAR, '(blank)'), '(all)') AS Purchase_Year,
               if(pattern & 2 = 0, coalesce(nullif(customer_state, '(all)'), '(blank)'), '(all)') AS customer_state,
               if(pattern & 4 = 0, coalesce(nullif(payment_type, '(all)'), '(blank)'), '(all)') AS payment_type,
               if(pattern & 8 = 0, coalesce(Delivery_Speed_Bucket, '(blank)'), '(all)') AS Delivery_Speed_Bucket
           )
    FROM (SELECT *, unnest(range(16)) AS pattern FROM fact)
),
credited AS (
    SELECT *, sum(revenue_cents) OVER (
               PARTITION BY Purchase_Year, customer_state, payment_type, Delivery_Speed_Bucket,
                            product_category_name_english
           ) AS category_cents
    FROM selected
)
SELECT Purchase_Year, customer_state, payment_type, Delivery_Speed_Bucket,
       count(*) AS Order_Count, min(Period) AS First_Period, max(Period) AS Last_Period,
       round_even(10000 * sum(1 - Is_Late) / count(Is_Late), 0) / 100 AS OnTime_Rate,
       round_even(100 * sum(review_score) / count(review_score), 0) / 100 AS Avg_Review,
       coalesce(sum(revenue_cents), 0) / 100 AS Total_Revenue,
       any_value(product_category_name_english ORDER BY category_cents DESC, product_category_name_english)
           AS Top_Category
FROM credited
GROUP BY 1, 2, 3, 4
