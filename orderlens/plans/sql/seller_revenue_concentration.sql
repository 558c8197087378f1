WITH totals AS (SELECT seller_id, sum(revenue_cents) AS cents FROM fact WHERE seller_id IS NOT NULL GROUP BY 1)
SELECT seller_id, cents / 100 AS revenue, row_number() OVER best AS rank,
       100 * sum(cents) OVER best / (SELECT nullif(sum(cents), 0) FROM totals) AS cumulative_share_pct
FROM totals
WINDOW best AS (ORDER BY cents DESC, seller_id)
