WITH states AS (
    SELECT seller_state, round_even(100 * sum(Days_To_Ship) / count(*), 0) / 100 + 0 AS Avg_Days_To_Ship
    FROM fact
    WHERE seller_state IS NOT NULL AND Days_To_Ship IS NOT NULL
    GROUP BY 1
),
sides AS (
    SELECT 'fastest' AS side, *, row_number() OVER (ORDER BY Avg_Days_To_Ship, seller_state)::INT AS rank FROM states
    UNION ALL
    SELECT 'slowest', *, row_number() OVER (ORDER BY Avg_Days_To_Ship DESC, seller_state)::INT FROM states
)
SELECT * FROM sides WHERE rank <= 10
