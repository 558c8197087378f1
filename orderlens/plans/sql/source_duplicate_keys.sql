WITH per_key(source, n, variants) AS (
    SELECT 'market_orders', count(*), count(DISTINCT t) FROM market_orders t GROUP BY order_id
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT t) FROM order_items t GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', count(*), count(DISTINCT t) FROM order_payments t GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'order_reviews', count(*), count(DISTINCT t) FROM order_reviews t GROUP BY review_id
    UNION ALL
    SELECT 'market_customers', count(*), count(DISTINCT t) FROM market_customers t GROUP BY customer_id
    UNION ALL
    SELECT 'sellers', count(*), count(DISTINCT t) FROM sellers t GROUP BY seller_id
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT t) FROM products t GROUP BY product_id
    UNION ALL
    SELECT 'category_translation', count(*), count(DISTINCT t)
    FROM category_translation t GROUP BY product_category_name
    UNION ALL
    SELECT 'geolocation', count(*), count(DISTINCT t) FROM geolocation t GROUP BY geolocation_zip_code_prefix
)
SELECT source, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n - 1), 0)::BIGINT AS n_duplicate_keys,
       coalesce(sum(n - variants), 0)::BIGINT AS n_duplicate_rows, coalesce(max(n), 0) AS max_rows_per_key
FROM unnest(['market_orders', 'order_items', 'order_payments', 'order_reviews', 'market_customers', 'sellers',
             'products', 'category_translation', 'geolocation']) AS sources(source)
LEFT JOIN per_key USING (source)
GROUP BY source
