SELECT payment_type, payment_installments, count(*) AS n_orders,
       round_even(sum(revenue_cents) / count(revenue_cents), 0) / 100 AS avg_revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS share_of_type_pct
FROM fact
WHERE payment_type IS NOT NULL AND payment_installments IS NOT NULL
GROUP BY 1, 2
