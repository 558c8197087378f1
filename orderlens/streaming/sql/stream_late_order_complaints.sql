SELECT DISTINCT order_id, review_id, Days_Early_Or_Late
FROM measured_orders
JOIN dated_reviews USING (order_id)
WHERE is_sale AND Is_Late = 1 AND review_score <= 2
  AND created_at BETWEEN purchased_at AND purchased_at + INTERVAL 60 DAY
