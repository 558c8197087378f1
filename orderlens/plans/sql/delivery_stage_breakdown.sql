SELECT Period, Is_Late, count(*) AS n_orders,
       avg(date_diff('second', purchased_at, approved_at)) / 86400 AS approval_days,
       avg(date_diff('second', approved_at, handed_over_at)) / 86400 AS seller_days,
       avg(date_diff('second', handed_over_at, delivered_at)) / 86400 AS carrier_days
FROM fact
WHERE purchased_at <= approved_at AND approved_at <= handed_over_at AND handed_over_at <= delivered_at
  AND Is_Late IS NOT NULL
GROUP BY 1, 2
