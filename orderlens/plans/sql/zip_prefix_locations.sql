WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           geolocation_city AS city, geolocation_state AS state
    FROM geolocation
    WHERE zip_code_prefix IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
),
cities AS (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, city
    FROM points GROUP BY 1, 2 ORDER BY 1, count(city) DESC, city
),
states AS (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, state
    FROM points GROUP BY 1, 2 ORDER BY 1, count(state) DESC, state
)
SELECT *
FROM (SELECT zip_code_prefix, count(*) AS n_points, median(lat) AS lat, median(lng) AS lng FROM points GROUP BY 1)
JOIN cities USING (zip_code_prefix)
JOIN states USING (zip_code_prefix)
