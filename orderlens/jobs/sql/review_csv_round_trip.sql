WITH missing(word) AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                   '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
)
SELECT if(review_id IN (FROM missing), NULL, review_id) AS review_id,
       if(order_id IN (FROM missing), NULL, order_id) AS order_id,
       review_score,
       if(review_comment_title IN (FROM missing), NULL, review_comment_title) AS review_comment_title,
       if(review_comment_message IN (FROM missing), NULL, review_comment_message) AS review_comment_message,
       if(review_creation_date IN (FROM missing), NULL, review_creation_date) AS review_creation_date
FROM order_reviews
