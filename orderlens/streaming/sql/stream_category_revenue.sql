SELECT Period, product_category_name_english, count(*) AS n_lines, coalesce(sum(line_cents), 0) / 100 AS revenue
FROM lines
JOIN (SELECT DISTINCT order_id, Period FROM fact WHERE Period IS NOT NULL) USING (order_id)
JOIN described_products USING (product_id)
GROUP BY 1, 2
