SELECT * EXCLUDE (arrival_id),
       year(created_date)::INTEGER AS created_year, month(created_date)::INTEGER AS created_month
FROM (SELECT * FROM request_lake UNION ALL BY NAME SELECT * FROM request_archive)
