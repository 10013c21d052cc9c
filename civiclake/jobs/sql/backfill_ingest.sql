SELECT year(created_date)::INTEGER AS created_year, month(created_date)::INTEGER AS created_month,
       * EXCLUDE (arrival_id)
FROM feed_rows
WHERE created_date > TIMESTAMP '2022-06-15' AND created_date <= TIMESTAMP '2025-04-15'
QUALIFY row_number() OVER (PARTITION BY created_year, created_month, unique_key ORDER BY arrival_id DESC) = 1
