WITH versions AS (
    SELECT unique_key, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (arrival_id) FROM request_lake)
    GROUP BY unique_key
)
SELECT unique_key, count(*) AS n_records, count(DISTINCT date_trunc('month', created_date)) AS n_months, n_versions
FROM request_lake JOIN versions USING (unique_key)
GROUP BY unique_key, n_versions
HAVING count(*) > 1
