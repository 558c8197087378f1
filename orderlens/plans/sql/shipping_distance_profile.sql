WITH places AS ($zip_prefix_locations),
routes AS (
    SELECT Total_Delivery_Days, Is_Late,
           sin(radians(c.lat - s.lat) / 2) ** 2
               + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2 AS h
    FROM fact
    LEFT JOIN places s ON s.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN places c ON c.zip_code_prefix = customer_zip_code_prefix
)
SELECT if(h IS NULL, -1, floor(2 * 6371 * asin(sqrt(least(1, greatest(0, h)))) / 250) * 250)::INT AS band_km,
       count(*) AS n_orders, avg(Total_Delivery_Days) AS avg_days, 100 * avg(Is_Late) AS late_rate_pct
FROM routes
GROUP BY 1
