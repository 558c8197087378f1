WITH RECURSIVE offers AS (SELECT DISTINCT seller_id, product_id FROM order_items WHERE seller_id IS NOT NULL),
links AS (SELECT DISTINCT a.seller_id AS one, b.seller_id AS other FROM offers a JOIN offers b USING (product_id)),
reach(seller_id, reached) AS (
    SELECT DISTINCT seller_id, seller_id FROM offers
    UNION
    SELECT seller_id, other FROM reach JOIN links ON one = reached
)
SELECT seller_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
