SELECT order_id, 'slow_ship' AS anomaly, count(*) AS n_rows FROM fact WHERE Days_To_Ship > 30 GROUP BY 1
UNION ALL SELECT order_id, 'negative_ship', count(*) FROM fact WHERE Days_To_Ship < 0 GROUP BY 1
UNION ALL SELECT order_id, 'late', count(*) FROM fact WHERE Is_Late = 1 GROUP BY 1
UNION ALL SELECT order_id, 'duplicate_id', count(*) - 1 FROM fact GROUP BY 1 HAVING count(*) > 1
