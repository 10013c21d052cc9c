WITH marts(table_name, row_count, total_requests) AS (
    SELECT 'mart_geo_borough_overall', count(DISTINCT borough), count(unique_key)
    FROM requests WHERE borough <> 'Unspecified'
    UNION ALL
    SELECT 'mart_geo_borough_summary', count(DISTINCT (borough, complaint_type)), count(unique_key) FROM requests
    UNION ALL
    SELECT 'mart_geo_community_board', count(DISTINCT community_board), count(unique_key)
    FROM requests WHERE is_residential
    UNION ALL
    SELECT 'mart_time_monthly_volume', count(DISTINCT (period, complaint_type)), count(unique_key) FROM requests
    UNION ALL
    SELECT 'mart_time_weekday_hour', count(DISTINCT (time_of_day, day_of_week, complaint_type)), count(unique_key)
    FROM requests
)
SELECT table_name, if(is_blocked, 'skipped', 'built') AS status, if(is_blocked, NULL, row_count) AS row_count,
       if(is_blocked, NULL, total_requests) AS total_requests
FROM (SELECT *, EXISTS (FROM request_lake WHERE unique_key IS NULL) AS is_blocked FROM marts)
