SELECT customer_state,
       sum(revenue_cents) FILTER (payment_type = 'credit_card') / 100 AS credit_card,
       sum(revenue_cents) FILTER (payment_type = 'boleto') / 100 AS boleto,
       sum(revenue_cents) FILTER (payment_type = 'voucher') / 100 AS voucher,
       sum(revenue_cents) FILTER (payment_type = 'debit_card') / 100 AS debit_card,
       sum(revenue_cents) FILTER (
           coalesce(payment_type, '') NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')
       ) / 100 AS other,
       sum(revenue_cents) / 100 AS Total
FROM fact
WHERE customer_state IS NOT NULL
GROUP BY 1
