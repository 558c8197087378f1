WITH links(from_table, to_table, n_rows, n_keys, orphans) AS (
    SELECT 'order_items', 'market_orders', count(*), count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM market_orders))
    FROM order_items
    UNION ALL
    SELECT 'order_payments', 'market_orders', count(*), count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM market_orders))
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'market_orders', count(*), count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM market_orders))
    FROM order_reviews
    UNION ALL
    SELECT 'market_orders', 'order_items', count(*), count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM order_items))
    FROM market_orders
    UNION ALL
    SELECT 'market_orders', 'order_payments', count(*), count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM order_payments))
    FROM market_orders
    UNION ALL
    SELECT 'market_orders', 'order_reviews', count(*), count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM order_reviews))
    FROM market_orders
    UNION ALL
    SELECT 'market_orders', 'market_customers', count(*), count(customer_id),
           list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM market_customers))
    FROM market_orders
    UNION ALL
    SELECT 'order_items', 'products', count(*), count(product_id),
           list(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
    FROM order_items
    UNION ALL
    SELECT 'order_items', 'sellers', count(*), count(seller_id),
           list(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM sellers))
    FROM order_items
    UNION ALL
    SELECT 'products', 'category_translation', count(*), count(product_category_name),
           list(product_category_name)
               FILTER (product_category_name NOT IN (SELECT product_category_name FROM category_translation))
    FROM products
)
SELECT from_table, to_table, n_rows, n_rows - n_keys AS n_null_keys, coalesce(len(orphans), 0) AS n_orphan_rows,
       coalesce(len(list_distinct(orphans)), 0) AS n_orphan_keys
FROM links
