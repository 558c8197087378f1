SELECT purchased_at::DATE AS purchase_date, count(*) AS n_rows, count(*) FILTER (NOT is_sale) AS n_removed,
       count(*) FILTER (is_sale AND delivered_at > promised_at) AS n_late,
       count(*) FILTER (is_sale AND approved_at < purchased_at) AS n_negative_ship,
       count(*) FILTER (is_sale AND approved_at >= purchased_at + INTERVAL 31 DAY) AS n_slow_ship
FROM timed_orders
GROUP BY 1
