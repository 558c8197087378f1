SELECT column_name, value, count(*) AS n, round_even(1000 * count(*) / (SELECT count(*) FROM fact), 0) / 10 AS pct
FROM fact UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (order_status, Delivery_Speed_Bucket, Satisfaction_Label, payment_type)
)
GROUP BY column_name, value
