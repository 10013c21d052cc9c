SELECT date_trunc('month', created_date - INTERVAL 1 MICROSECOND)::DATE AS month,
       count(*) AS records, max(created_date)::DATE AS mark
FROM request_lake
GROUP BY ALL
