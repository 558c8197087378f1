WITH versions AS (
    SELECT DISTINCT ON (order_id, updated_at) order_id, updated_at AS valid_from,
           struct_pack(customer_id, order_status, order_purchase_timestamp, order_approved_at,
                       order_delivered_carrier_date, order_delivered_customer_date,
                       order_estimated_delivery_date) AS state
    FROM (SELECT * FROM market_orders UNION ALL BY NAME SELECT * FROM order_updates)
    ORDER BY order_id, updated_at, update_id DESC
),
changes AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT order_id, (row_number() OVER in_time)::INT AS version_no, valid_from, lead(valid_from) OVER in_time AS valid_to,
       lead(valid_from) OVER in_time IS NULL AS is_current, state.*
FROM changes
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
