SELECT order_id, order_status, Purchase_Year, Purchase_Month_Num, Purchase_Month_Name, Purchase_Quarter,
       Purchase_Week, Days_To_Ship, Days_In_Transit, Total_Delivery_Days, Is_Late, Days_Early_Or_Late,
       Delivery_Speed_Bucket
FROM measured_orders
WHERE is_sale
