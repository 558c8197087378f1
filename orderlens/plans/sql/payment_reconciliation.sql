SELECT DISTINCT order_id, Total_Revenue, payment_value, (paid_cents - revenue_cents) / 100 AS difference,
       CASE WHEN revenue_cents IS NULL THEN 'no_lines'
            WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN paid_cents > revenue_cents + 1 THEN 'overpaid'
            WHEN paid_cents < revenue_cents - 1 THEN 'underpaid' END AS outcome
FROM fact
WHERE outcome IS NOT NULL
