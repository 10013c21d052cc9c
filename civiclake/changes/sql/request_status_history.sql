WITH marked AS (
    SELECT *, row_number() OVER fetched = 1 OR status IS DISTINCT FROM lag(status) OVER fetched
                  OR agency IS DISTINCT FROM lag(agency) OVER fetched AS starts
    FROM (SELECT DISTINCT * FROM request_feed WHERE unique_key IS NOT NULL)
    WINDOW fetched AS (PARTITION BY unique_key ORDER BY fetched_at, delivery_id)
), versions AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY unique_key ORDER BY fetched_at, delivery_id))::INTEGER
                  AS version_number
    FROM marked
)
SELECT unique_key, version_number, status, agency, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY unique_key ORDER BY version_number) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS deliveries
FROM versions
GROUP BY unique_key, version_number, status, agency
