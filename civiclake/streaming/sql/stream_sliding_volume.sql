SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, borough, count(*) AS reports
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, created) - to_hours(unnest([0, 6, 12, 18])) AS window_start, borough
    FROM (
        SELECT DISTINCT unique_key, created, borough FROM deliveries
        WHERE unique_key IS NOT NULL AND created IS NOT NULL
    )
)
GROUP BY ALL
