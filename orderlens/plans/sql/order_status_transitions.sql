SELECT o.order_id IS NULL AS is_new, o.order_status AS from_status, u.order_status AS to_status,
       count(DISTINCT u.order_id) AS n_orders
FROM ($stream_order_state) u
LEFT JOIN market_orders o ON o.order_id = u.order_id
GROUP BY 1, 2, 3
