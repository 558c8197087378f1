SELECT order_id, order_status, Purchase_Year, Purchase_Month_Num, Purchase_Month_Name, Purchase_Quarter,
       Purchase_Week, Days_To_Ship, Days_In_Transit, Total_Delivery_Days, Is_Late, Days_Early_Or_Late,
       Delivery_Speed_Bucket, Total_Revenue, Total_Items, Total_Freight, Avg_Item_Price, Freight_Ratio,
       product_category_name_english, product_weight_g, product_volume_cm3, customer_state, customer_city,
       seller_state, seller_city, seller_id, review_score, Satisfaction_Label, payment_type,
       payment_installments, payment_value
FROM fact
