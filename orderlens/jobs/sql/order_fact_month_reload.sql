WITH reloaded AS (
    SELECT * FROM ($order_fact) WHERE 100 * Purchase_Year + Purchase_Month_Num IS DISTINCT FROM 201809
    UNION ALL
    SELECT * FROM ($order_fact_upsert) WHERE Purchase_Year = 2018 AND Purchase_Month_Num = 9
)
SELECT printf('%04d-%02d', Purchase_Year, Purchase_Month_Num) AS Period, count(*) AS n_rows,
       count(Total_Delivery_Days) AS n_delivered, count(*) FILTER (Is_Late = 1) AS n_late,
       coalesce(sum(Total_Revenue::DECIMAL(18, 2)), 0)::DOUBLE AS Total_Revenue
FROM reloaded
GROUP BY 1
