WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING n_both >= 2
