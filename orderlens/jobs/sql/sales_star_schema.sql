SELECT l.order_id, l.order_item_id, l.price, l.freight_value, l.line_cents / 100 AS Revenue,
       if(o.purchased_at::DATE BETWEEN '2016-09-01' AND '2018-10-31', strftime(o.purchased_at, '%Y-%m-%d'), NULL) AS "Date",
       p.product_id, p.product_category_name_english, s.seller_id, s.seller_state,
       c.customer_id, c.customer_unique_id, c.customer_state
FROM lines l
JOIN (SELECT DISTINCT order_id, customer_id, purchased_at FROM timed_orders WHERE is_sale) o ON o.order_id = l.order_id
LEFT JOIN described_products p ON p.product_id = l.product_id
LEFT JOIN sellers s ON s.seller_id = l.seller_id
LEFT JOIN market_customers c ON c.customer_id = o.customer_id
