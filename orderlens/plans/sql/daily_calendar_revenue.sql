WITH calendar AS (SELECT unnest(generate_series(DATE '2016-09-01', DATE '2018-10-31', INTERVAL 1 DAY))::DATE AS d),
days AS (
    SELECT d, count(order_id) AS Order_Count, coalesce(sum(revenue_cents), 0) AS cents
    FROM calendar
    LEFT JOIN fact ON purchased_at::DATE = d
    GROUP BY d
)
SELECT strftime(d, '%Y-%m-%d') AS "Date", (isodow(d) >= 6)::INT AS Is_Weekend, Order_Count,
       cents / 100 AS Total_Revenue, avg(cents) OVER (ORDER BY d ROWS 6 PRECEDING) / 100 AS Revenue_7d_Avg
FROM days
