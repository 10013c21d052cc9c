SELECT *, year(created_date)::INTEGER AS created_year, month(created_date)::INTEGER AS created_month
FROM request_lake
QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY created_year, created_month, unique_key)
