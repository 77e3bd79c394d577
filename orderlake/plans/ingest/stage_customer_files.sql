SELECT file_name,
       cells[1] AS customer_id,
       cells[2] AS customer_unique_id,
       cells[3]::BIGINT AS customer_zip_code_prefix,
       cells[4] AS customer_city,
       cells[5] AS customer_state
FROM judged_lines
WHERE export = 'customers' AND is_accepted
