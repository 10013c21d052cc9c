WITH moments(as_of) AS (
    VALUES (TIMESTAMP '2024-12-29 09:00'), (TIMESTAMP '2024-12-30 09:00'), (TIMESTAMP '2025-04-17 09:00')
), readings(source_table, as_of, newest_created) AS (
    SELECT 'request_lake', as_of, (SELECT max(created_date) FROM request_lake WHERE created_date <= as_of) FROM moments
    UNION ALL
    SELECT 'request_feed', as_of, (SELECT max(created) FROM deliveries WHERE created <= as_of) FROM moments
)
SELECT *, date_diff('microsecond', newest_created, as_of) / 3600e6 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 30 THEN 'warn' ELSE 'pass' END
           AS status
FROM readings
