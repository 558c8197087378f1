WITH sold AS (
    SELECT f.product_category_name_english AS order_category, p.product_category_name_english AS line_category,
           coalesce(line_cents, 0) AS cents
    FROM fact f
    JOIN lines l USING (order_id)
    LEFT JOIN described_products p ON p.product_id = l.product_id
),
by_order AS (SELECT order_category, sum(cents) AS first_cents FROM sold GROUP BY 1),
by_line AS (SELECT line_category, sum(cents) AS own_cents FROM sold GROUP BY 1)
SELECT line_category AS product_category_name_english, coalesce(first_cents, 0) / 100 AS first_item_revenue,
       own_cents / 100 AS line_revenue, (coalesce(first_cents, 0) - own_cents) / 100 AS difference
FROM by_line
LEFT JOIN by_order ON order_category IS NOT DISTINCT FROM line_category
