SELECT payment_type, count(*) AS Order_Count,
       round_even(sum(revenue_cents) / count(revenue_cents), 0) / 100 AS Avg_Revenue,
       row_number() OVER (ORDER BY count(*) DESC, payment_type)::INT AS rank
FROM fact
WHERE payment_type IS NOT NULL
GROUP BY 1
