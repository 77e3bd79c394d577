SELECT file_name,
       cells[1] AS product_id,
       cells[2] AS product_category_name,
       cells[3]::BIGINT AS product_name_lenght,
       cells[4]::BIGINT AS product_description_lenght,
       cells[5]::BIGINT AS product_photos_qty,
       cells[6]::BIGINT AS product_weight_g,
       cells[7]::BIGINT AS product_length_cm,
       cells[8]::BIGINT AS product_height_cm,
       cells[9]::BIGINT AS product_width_cm
FROM judged_lines
WHERE export = 'products' AND is_accepted
