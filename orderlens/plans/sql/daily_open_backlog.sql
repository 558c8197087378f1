WITH calendar AS (SELECT unnest(generate_series(DATE '2016-09-01', DATE '2018-10-31', INTERVAL 1 DAY))::DATE AS d)
SELECT d AS "day", count(order_id) AS n_open, count(order_id) FILTER (promised_at::DATE <= d) AS n_overdue
FROM calendar
LEFT JOIN fact ON purchased_at::DATE <= d AND d < coalesce(delivered_at::DATE, DATE '9999-12-31')
GROUP BY d
