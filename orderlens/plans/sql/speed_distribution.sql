SELECT Bucket, count(order_id) AS "Count",
       round_even(1000 * count(order_id) / nullif((SELECT count(Total_Delivery_Days) FROM fact), 0), 0) / 10 AS Pct,
       "position"
FROM (VALUES ('Fast', 1), ('Normal', 2), ('Slow', 3), ('Very Slow', 4)) AS buckets(Bucket, "position")
LEFT JOIN fact ON Delivery_Speed_Bucket = Bucket
GROUP BY Bucket, "position"
