-- The customer ids that chains of shared signatures connect.
signed_customers AS (
    SELECT DISTINCT id,
        [
            nullif(translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            FOR part IN [customer_first_name, customer_last_name, customer_address]
        ] AS signature
    FROM src_customer
),
customer_links AS (
    SELECT a.id, b.id AS other
    FROM signed_customers a
    JOIN signed_customers b USING (signature)
    WHERE list_count(signature) = 3
),
reached_customers AS (
    SELECT id, id AS other FROM signed_customers
    UNION
    SELECT r.id, l.other FROM reached_customers r JOIN customer_links l ON l.id = r.other
),
customer_clusters AS (
    SELECT id AS customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
    FROM reached_customers
    GROUP BY id
)
