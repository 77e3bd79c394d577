WITH purchases AS (
    SELECT person, purchase_month, min(purchase_month) OVER (PARTITION BY person) AS cohort_month
    FROM first_orders WHERE person IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT person) AS n_active,
       cohort_size,
       n_active / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
