SELECT product_category_name_english, sum(revenue_cents) / 100 AS Total_Revenue,
       row_number() OVER (ORDER BY sum(revenue_cents) DESC, product_category_name_english)::INT AS rank
FROM fact
WHERE product_category_name_english IS NOT NULL
GROUP BY 1
QUALIFY rank <= 10
