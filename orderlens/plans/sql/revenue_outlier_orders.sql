WITH percentile(t) AS ($revenue_threshold)
SELECT order_id, Total_Revenue, (SELECT t / 10000 FROM percentile) AS threshold
FROM fact
WHERE 100 * revenue_cents > (SELECT t FROM percentile)
