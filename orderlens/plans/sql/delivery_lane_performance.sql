SELECT seller_state, customer_state, count(*) AS n_orders, avg(Total_Delivery_Days) AS avg_days,
       quantile_cont(Total_Delivery_Days, 0.5) AS median_days, quantile_cont(Total_Delivery_Days, 0.9) AS p90_days,
       100 * avg(Is_Late) AS late_rate_pct
FROM fact
WHERE Total_Delivery_Days IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY 1, 2
