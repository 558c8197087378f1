WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM order_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM fact)
    GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.popularity * b.popularity) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.popularity, b.popularity
HAVING count(*) >= 2
