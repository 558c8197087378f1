-- The 99th percentile of revenue, in hundredths of a cent so that it is a whole number.
WITH sorted AS (
    SELECT list(revenue_cents ORDER BY revenue_cents) AS v, 99 * (count(*) - 1) AS place
    FROM fact
    WHERE revenue_cents IS NOT NULL
)
SELECT v[place // 100 + 1] * (100 - place % 100) + coalesce(v[place // 100 + 2], 0) * (place % 100) FROM sorted
