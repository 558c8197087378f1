WITH sold AS (
    SELECT product_category_name_english, product_id, count(*) AS n_lines, coalesce(sum(line_cents), 0) / 100 AS revenue
    FROM lines
    JOIN described_products USING (product_id)
    WHERE order_id IN (SELECT order_id FROM fact)
    GROUP BY 1, 2
)
SELECT product_category_name_english,
       row_number() OVER (PARTITION BY product_category_name_english ORDER BY revenue DESC, product_id)::INT AS rank,
       product_id, n_lines, revenue
FROM sold
QUALIFY rank <= 3
