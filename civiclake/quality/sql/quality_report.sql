WITH results(layer, check_name, severity, failures) AS (
    SELECT 'raw', 'key_not_null', 'error', count(*) - count(unique_key) FROM request_lake
    UNION ALL SELECT 'raw', 'created_not_null', 'error', count(*) - count(created_date) FROM request_lake
    UNION ALL SELECT 'raw', 'key_unique', 'warn', count(unique_key)
        FROM (SELECT unique_key FROM request_lake GROUP BY unique_key HAVING count(*) > 1)
    UNION ALL SELECT 'staging', 'key_not_null', 'error', count(*) - count(unique_key) FROM requests
    UNION ALL SELECT 'staging', 'created_not_null', 'error', count(*) - count(created_date) FROM requests
    UNION ALL SELECT 'staging', 'key_unique', 'error', count(unique_key)
        FROM (SELECT unique_key FROM requests GROUP BY unique_key HAVING count(*) > 1)
    UNION ALL SELECT 'staging', 'borough_accepted', 'warn', count(DISTINCT borough) FROM requests
        WHERE borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    UNION ALL SELECT 'staging', 'status_accepted', 'warn', count(DISTINCT status) FROM requests
        WHERE status NOT IN ('Open', 'Closed', 'Pending', 'Assigned', 'Canceled')
    UNION ALL SELECT 'staging', 'closed_after_created', 'warn', count(*) FROM requests WHERE closed < created_date
    UNION ALL SELECT 'enriched', 'validity_flag', 'error', count(*) FROM requests WHERE minutes < 0
)
SELECT *, if(failures > 0, severity, 'pass') AS status FROM results
