SELECT DISTINCT seller_id, delivered_at::DATE AS delivery_date,
       count(*) OVER (PARTITION BY seller_id, delivered_at::DATE) AS n_delivered,
       count(*) OVER recent AS n_delivered_30d, (sum(Is_Late) OVER recent)::BIGINT AS n_late_30d,
       100 * n_late_30d / n_delivered_30d AS late_rate_30d_pct
FROM fact
WHERE seller_id IS NOT NULL AND Is_Late IS NOT NULL
WINDOW recent AS (PARTITION BY seller_id ORDER BY delivered_at::DATE RANGE INTERVAL 29 DAY PRECEDING)
