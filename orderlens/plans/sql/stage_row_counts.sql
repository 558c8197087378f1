WITH kept AS (SELECT * FROM measured_orders WHERE is_sale),
with_items AS (SELECT * FROM kept LEFT JOIN line_totals USING (order_id)),
with_customers AS (SELECT * FROM with_items LEFT JOIN market_customers USING (customer_id)),
with_reviews AS (SELECT * FROM with_customers LEFT JOIN latest_reviews USING (order_id)),
with_products AS (SELECT * FROM with_reviews LEFT JOIN described_products USING (product_id)),
with_sellers AS (SELECT * FROM with_products LEFT JOIN sellers USING (seller_id)),
with_payments AS (SELECT * FROM with_sellers LEFT JOIN payment_totals USING (order_id))
SELECT '01_orders_raw' AS stage, count(*) AS n_rows FROM market_orders
UNION ALL SELECT '02_orders_filtered', count(*) FROM kept
UNION ALL SELECT '03_items_raw', count(*) FROM order_items
UNION ALL SELECT '04_items_grouped', count(DISTINCT order_id) FROM order_items
UNION ALL SELECT '05_products_raw', count(*) FROM products
UNION ALL SELECT '06_reviews_raw', count(*) FROM order_reviews
UNION ALL SELECT '07_reviews_deduped', count(DISTINCT order_id) FROM order_reviews
UNION ALL SELECT '08_payments_raw', count(*) FROM order_payments
UNION ALL SELECT '09_payments_processed', count(DISTINCT order_id) FROM order_payments
UNION ALL SELECT '10_after_items_join', count(*) FROM with_items
UNION ALL SELECT '11_after_customers_join', count(*) FROM with_customers
UNION ALL SELECT '12_after_reviews_join', count(*) FROM with_reviews
UNION ALL SELECT '13_after_products_join', count(*) FROM with_products
UNION ALL SELECT '14_after_sellers_join', count(*) FROM with_sellers
UNION ALL SELECT '15_after_payments_join', count(*) FROM with_payments
UNION ALL SELECT '16_tbl_analytics_final', count(*) FROM fact
