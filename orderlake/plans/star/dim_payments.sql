SELECT payment_type, payment_installments,
       if(min(ingested_at) < DATE '2024-09-01', 1, 2) AS load_no,
       min(ingested_at) AS first_seen_at
FROM stg_payments
GROUP BY payment_type, payment_installments
