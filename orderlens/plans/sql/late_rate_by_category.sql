SELECT product_category_name_english, sum(Is_Late)::BIGINT AS Late_Count, count(*) AS Total,
       round_even(10000 * Late_Count / Total, 0) / 100 AS Late_Rate_Pct,
       row_number() OVER (ORDER BY Late_Rate_Pct DESC, product_category_name_english)::INT AS rank
FROM fact
WHERE product_category_name_english IS NOT NULL AND Is_Late IS NOT NULL
GROUP BY 1
QUALIFY rank <= 10
