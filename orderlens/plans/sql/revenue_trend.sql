WITH months AS (SELECT Period, coalesce(sum(revenue_cents), 0) AS cents FROM fact WHERE Period IS NOT NULL GROUP BY 1)
SELECT Period, cents / 100 AS Total_Revenue, sum(cents) OVER (ORDER BY Period) / 100 AS Running_Revenue FROM months
