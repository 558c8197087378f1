WITH per_order AS (
    SELECT seller_id, order_id, Is_Late, review_score, count(*) AS n, sum(line_cents) AS cents,
           count(*) FILTER (handed_over_at > hand_over_by) AS missed
    FROM lines
    JOIN (SELECT DISTINCT order_id, handed_over_at, Is_Late, review_score FROM fact) USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, count(*) AS n_orders, sum(n)::BIGINT AS n_lines, coalesce(sum(cents), 0) / 100 AS revenue,
       sum(missed)::BIGINT AS n_missed_handovers, 100 * avg(Is_Late) AS late_rate_pct, avg(review_score) AS avg_review
FROM per_order
GROUP BY 1
