WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, nullif(customer_unique_id, '') AS person
    FROM stg_customers WHERE customer_id <> ''
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN accounts a ON a.customer_id = other_id JOIN accounts b USING (person)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS n_accounts
FROM reachable
GROUP BY customer_id
