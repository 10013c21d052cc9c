WITH marked AS (
    SELECT *, created_date - INTERVAL 6 HOUR
                  > lag(created_date) OVER (PARTITION BY incident_address, complaint_type ORDER BY created_date)
                  AS starts
    FROM request_lake
    WHERE unique_key IS NOT NULL AND incident_address IS NOT NULL AND complaint_type IS NOT NULL
), episodes AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY incident_address, complaint_type ORDER BY created_date)
                  AS episode
    FROM marked
)
SELECT incident_address, complaint_type, min(created_date) AS first_created, max(created_date) AS last_created,
       count(DISTINCT unique_key) AS requests
FROM episodes
GROUP BY incident_address, complaint_type, episode
HAVING count(DISTINCT unique_key) > 1
