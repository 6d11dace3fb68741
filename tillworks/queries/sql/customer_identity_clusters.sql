WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, nullif(customer_email, sha256('')) AS email FROM silver_orders
), links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM accounts AS one JOIN accounts AS other USING (email)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reach.customer_id, links.neighbour FROM reach JOIN links ON links.customer_id = reached
), members AS (
    SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY customer_id
)
SELECT customer_id, cluster_id, cluster_size, cluster_emails
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_size,
        count(DISTINCT email) AS cluster_emails
    FROM members JOIN accounts USING (customer_id)
    GROUP BY cluster_id
) USING (cluster_id)
