SELECT year(created_date)::INTEGER AS created_year, month(created_date)::INTEGER AS created_month, unique_key,
       CASE WHEN bool_and(is_new) OVER same_key THEN 'inserted' WHEN is_new THEN 'updated' ELSE 'kept' END AS action,
       created_date, closed_date, complaint_type, borough, status
FROM (SELECT *, false AS is_new FROM request_lake UNION ALL BY NAME SELECT *, true AS is_new FROM feed_rows)
WHERE date_trunc('month', created_date) IN (SELECT date_trunc('month', created_date) FROM feed_rows)
WINDOW same_key AS (PARTITION BY date_trunc('month', created_date), unique_key)
QUALIFY row_number() OVER (same_key ORDER BY is_new DESC, arrival_id DESC) = 1
