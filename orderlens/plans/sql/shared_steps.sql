-- The steps that the other statements build on: `all_orders` of any status, and the `fact` of sales.
WITH timed_orders AS (
    SELECT *,
           CASE WHEN order_purchase_timestamp SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased_at,
           CASE WHEN order_approved_at SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved_at,
           CASE WHEN order_delivered_carrier_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS handed_over_at,
           CASE WHEN order_delivered_customer_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_at,
           CASE WHEN order_estimated_delivery_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS promised_at,
           order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable') AS is_sale
    FROM market_orders
),
measured_orders AS (
    SELECT *,
           strftime(purchased_at, '%Y-%m') AS Period,
           year(purchased_at)::INT AS Purchase_Year,
           month(purchased_at)::INT AS Purchase_Month_Num,
           monthname(purchased_at) AS Purchase_Month_Name,
           quarter(purchased_at)::INT AS Purchase_Quarter,
           weekofyear(purchased_at)::INT AS Purchase_Week,
           floor(date_diff('second', purchased_at, approved_at) / 86400)::BIGINT AS Days_To_Ship,
           floor(date_diff('second', approved_at, handed_over_at) / 86400)::BIGINT AS Days_In_Transit,
           floor(date_diff('second', purchased_at, delivered_at) / 86400)::BIGINT AS Total_Delivery_Days,
           (delivered_at > promised_at)::INT AS Is_Late,
           floor(date_diff('second', delivered_at, promised_at) / 86400)::BIGINT AS Days_Early_Or_Late,
           CASE WHEN Total_Delivery_Days <= 7 THEN 'Fast'
                WHEN Total_Delivery_Days <= 14 THEN 'Normal'
                WHEN Total_Delivery_Days <= 21 THEN 'Slow'
                WHEN Total_Delivery_Days > 21 THEN 'Very Slow' END AS Delivery_Speed_Bucket
    FROM timed_orders
),
lines AS (
    SELECT *,
           (price::DECIMAL(18, 2) * 100)::BIGINT AS price_cents,
           (freight_value::DECIMAL(18, 2) * 100)::BIGINT AS freight_cents,
           price_cents + freight_cents AS line_cents,
           CASE WHEN shipping_limit_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS hand_over_by
    FROM order_items
),
line_totals AS (
    SELECT order_id,
           coalesce(sum(line_cents), 0)::BIGINT AS revenue_cents,
           revenue_cents / 100 AS Total_Revenue,
           count(order_item_id) AS Total_Items,
           coalesce(sum(freight_cents), 0) / 100 AS Total_Freight,
           round_even(sum(price_cents) / count(price_cents), 0) / 100 AS Avg_Item_Price,
           round_even(avg(round_even(10000 * freight_cents / nullif(line_cents, 0), 0)), 0) AS freight_points,
           freight_points / 10000 AS Freight_Ratio,
           any_value(product_id ORDER BY order_item_id NULLS LAST, product_id NULLS LAST) AS product_id,
           any_value(seller_id ORDER BY order_item_id NULLS LAST, product_id NULLS LAST, seller_id) AS seller_id
    FROM lines
    GROUP BY order_id
),
dated_reviews AS (
    SELECT *,
           CASE WHEN review_creation_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created_at,
           CASE WHEN review_score <= 2 THEN 'Negative'
                WHEN review_score = 3 THEN 'Neutral'
                WHEN review_score > 3 THEN 'Positive' END AS Satisfaction_Label
    FROM order_reviews
),
latest_reviews AS (
    SELECT DISTINCT ON (order_id) order_id, review_score, Satisfaction_Label, created_at
    FROM dated_reviews
    ORDER BY order_id, created_at DESC NULLS LAST, review_score DESC NULLS LAST
),
payment_totals AS (
    SELECT DISTINCT ON (order_id) order_id, payment_type, payment_installments,
           coalesce(sum(p.payment_value::DECIMAL(18, 2) * 100) OVER (PARTITION BY order_id), 0)::BIGINT AS paid_cents,
           paid_cents / 100 AS payment_value
    FROM order_payments p
    ORDER BY order_id, p.payment_value DESC NULLS LAST, payment_type NULLS LAST, payment_installments NULLS LAST
),
described_products AS (
    SELECT product_id,
           coalesce(t.product_category_name_english, product_category_name, 'uncategorized')
               AS product_category_name_english,
           product_weight_g,
           product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
    FROM products
    LEFT JOIN category_translation t USING (product_category_name)
),
all_orders AS (
    SELECT *
    FROM measured_orders
    LEFT JOIN line_totals USING (order_id)
    LEFT JOIN market_customers USING (customer_id)
    LEFT JOIN latest_reviews USING (order_id)
    LEFT JOIN described_products USING (product_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN payment_totals USING (order_id)
),
fact AS (
    SELECT * FROM all_orders WHERE is_sale
)
