WITH points AS (
    SELECT product_category_name_english, freight_value AS y, product_weight_g / 1000 AS x
    FROM order_items
    JOIN described_products USING (product_id)
    WHERE freight_value IS NOT NULL AND product_weight_g IS NOT NULL
),
fits AS (
    SELECT product_category_name_english, regr_intercept(y, x) AS base_freight, regr_slope(y, x) AS freight_per_kg
    FROM points
    GROUP BY 1
    HAVING count(DISTINCT x) >= 3
)
SELECT product_category_name_english, count(*) AS n_lines, base_freight, freight_per_kg,
       round(sqrt(avg((y - base_freight - freight_per_kg * x) ** 2)), 6) AS rmse
FROM points
LEFT JOIN fits USING (product_category_name_english)
GROUP BY ALL
