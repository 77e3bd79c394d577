WITH times AS (
    SELECT unnest([purchase_ts, approved_ts, delivered_ts])::DATE AS day FROM stg_orders
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM times)
SELECT strftime(day, '%Y%m%d')::INT AS date_key,
       day AS calendar_date,
       year(day)::INT AS calendar_year,
       quarter(day)::INT AS quarter_no,
       month(day)::INT AS month_no,
       dayofmonth(day)::INT AS day_no,
       isodow(day)::INT AS weekday_no,
       week(day)::INT AS iso_week,
       isodow(day) >= 6 AS is_weekend
FROM days
