SELECT Period, count(*) AS Order_Count, (row_number() OVER (ORDER BY count(*) DESC, Period) = 1)::INT AS Is_Peak
FROM fact
WHERE Period IS NOT NULL
GROUP BY 1
