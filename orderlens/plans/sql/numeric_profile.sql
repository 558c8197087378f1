WITH hundredths AS (
    SELECT 'Total_Revenue' AS column_name, list(revenue_cents) AS v FROM fact
    UNION ALL SELECT 'Total_Delivery_Days', list(100 * Total_Delivery_Days) FROM fact
    UNION ALL SELECT 'Days_To_Ship', list(100 * Days_To_Ship) FROM fact
    UNION ALL SELECT 'review_score', list(100 * review_score::BIGINT) FROM fact
)
SELECT column_name, list_min(v) / 100 AS "min", list_max(v) / 100 AS "max",
       round_even(list_sum(v) / list_count(v), 0) / 100 AS mean, round_even(list_median(v), 0) / 100 AS median
FROM hundredths
