-- Merging the updates gives the fact that a rebuild from the current orders would.
WITH current_orders AS (
    SELECT * FROM market_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, updated_at) FROM ($stream_order_state)
)
SELECT * FROM (
    WITH market_orders AS (SELECT * FROM current_orders)
    SELECT * FROM ($shared_steps $order_fact)
)
