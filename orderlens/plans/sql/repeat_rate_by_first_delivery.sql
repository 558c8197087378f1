WITH first_orders AS (
    SELECT DISTINCT ON (customer_unique_id) Period, Is_Late,
           count(DISTINCT purchased_at) OVER (PARTITION BY customer_unique_id) > 1 AS returned
    FROM fact
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
    ORDER BY customer_unique_id, purchased_at, order_id
)
SELECT Period AS cohort, Is_Late, count(*) AS n_buyers, count(*) FILTER (returned) AS n_returned,
       100 * n_returned / n_buyers AS repeat_pct
FROM first_orders
GROUP BY 1, 2
