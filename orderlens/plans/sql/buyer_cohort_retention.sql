WITH purchases AS (
    SELECT customer_unique_id, purchased_at, min(purchased_at) OVER (PARTITION BY customer_unique_id) AS first_at
    FROM fact
    WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
),
activity AS (
    SELECT strftime(first_at, '%Y-%m') AS cohort, date_diff('month', first_at, purchased_at)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS n_buyers
    FROM purchases
    GROUP BY 1, 2
)
SELECT *, max(n_buyers) OVER (PARTITION BY cohort) AS cohort_size, 100 * n_buyers / cohort_size AS retention_pct
FROM activity
