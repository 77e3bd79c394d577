WITH RECURSIVE links AS (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_members a
    JOIN basket_members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
scores (step, product_id, n_products, n_neighbours, score) AS (
    SELECT 0, source, count(*) OVER (), count(*), 1 / count(*) OVER () FROM links GROUP BY source
    UNION ALL
    SELECT step + 1, target, n_products, count(*), 0.15 / n_products + 0.85 * sum(score * share)
    FROM scores JOIN links ON source = product_id
    WHERE step < 10
    GROUP BY step, target, n_products
)
SELECT product_id, n_neighbours, score FROM scores WHERE step = 10
