WITH categories AS (
    SELECT product_category_name_english, sum(freight_points) / count(freight_points) AS points
    FROM fact
    WHERE product_category_name_english IS NOT NULL
    GROUP BY 1
)
SELECT product_category_name_english, round_even(points, 0) / 100 AS Freight_Pct,
       row_number() OVER (ORDER BY points DESC NULLS LAST, product_category_name_english)::INT AS rank
FROM categories
QUALIFY rank <= 10
