SELECT product_id, nullif(product_category_name, '') AS staged_category
FROM latest_products
WHERE staged_category IS NULL OR load_date >= DATE '2024-07-01'
