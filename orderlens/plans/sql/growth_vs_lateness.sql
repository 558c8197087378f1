WITH months AS (
    SELECT Period, date_trunc('month', purchased_at) AS first_day, count(*) AS n, 100 * avg(Is_Late) AS rate
    FROM fact
    WHERE Period IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.Period, m.n AS Order_Count, 100 * (m.n - p.n) / p.n AS Growth_Pct, m.rate AS Late_Rate_Pct,
       m.rate - p.rate AS Late_Rate_Change
FROM months m
LEFT JOIN months p ON p.first_day + INTERVAL 1 MONTH = m.first_day
