WITH merged AS (
    SELECT *, (SELECT min(run_date) FROM loads WHERE load_date < sees_before) AS merged_on
    FROM stg_products WHERE product_id IS NOT NULL
),
batches AS (
    SELECT *, coalesce(product_category_name, '') AS tracked FROM merged
    QUALIFY row_number() OVER (PARTITION BY product_id, merged_on ORDER BY load_seq DESC) = 1
),
marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER by_merge AS starts,
           lead(merged_on) OVER by_merge AS next_merge
    FROM batches WINDOW by_merge AS (PARTITION BY product_id ORDER BY merged_on)
),
versions AS (
    SELECT *, max(merged_on) FILTER (starts) OVER (PARTITION BY product_id ORDER BY merged_on)
        AS effective_date
    FROM marked
)
SELECT product_id,
       first_value(product_category_name) OVER (of_version ORDER BY merged_on)
           AS product_category_name,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       effective_date,
       coalesce(next_merge - 1, DATE '9999-12-31') AS expiration_date,
       next_merge IS NULL AS is_current
FROM versions
WINDOW of_version AS (PARTITION BY product_id, effective_date)
QUALIFY merged_on = max(merged_on) OVER of_version
