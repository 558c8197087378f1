WITH checks AS (
    SELECT order_id,
           list_count([purchased_at, approved_at, handed_over_at, delivered_at, promised_at]) < list_count([
               order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date
           ]) AS unreadable_time,
           purchased_at IS NULL AS missing_purchase,
           order_status = 'delivered' AND delivered_at IS NULL AS missing_delivery,
           approved_at < purchased_at AS approved_before_purchase,
           handed_over_at < approved_at AS carrier_before_approval,
           delivered_at < handed_over_at AS delivered_before_carrier
    FROM timed_orders
)
SELECT DISTINCT order_id, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (order_id)) INTO NAME rule VALUE broken)
WHERE broken
