SELECT strftime(created_at, '%Y-%m') AS Period, Satisfaction_Label, count(*) AS n_orders
FROM latest_reviews
GROUP BY 1, 2
