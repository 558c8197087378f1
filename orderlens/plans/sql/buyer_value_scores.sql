WITH buyers AS (
    SELECT customer_unique_id, (DATE '2018-10-31' - max(purchased_at)::DATE)::INT AS recency_days, count(*) AS n_orders,
           coalesce(sum(revenue_cents), 0) / 100 AS revenue
    FROM (SELECT DISTINCT order_id, customer_unique_id, purchased_at, revenue_cents FROM fact)
    WHERE customer_unique_id NOTNULL AND purchased_at NOTNULL
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
