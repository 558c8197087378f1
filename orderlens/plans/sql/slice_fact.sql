SELECT *
FROM ($order_fact)
WHERE Purchase_Year = 2018 AND customer_state IN ('XA', 'XB') AND payment_type IN ('credit_card', 'voucher')
  AND Delivery_Speed_Bucket IN ('Slow', 'Very Slow')
