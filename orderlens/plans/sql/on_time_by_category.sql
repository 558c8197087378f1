SELECT product_category_name_english, 100 * sum(1 - Is_Late) / count(*) AS OnTime_Rate,
       row_number() OVER (ORDER BY OnTime_Rate DESC, product_category_name_english)::INT AS rank
FROM fact
WHERE product_category_name_english IS NOT NULL AND Is_Late IS NOT NULL
GROUP BY 1
QUALIFY rank <= 5
