WITH RECURSIVE used AS MATERIALIZED (
    SELECT * FROM located WHERE unique_key IS NOT NULL AND complaint_type IS NOT NULL
), links AS MATERIALIZED (
    SELECT one.unique_key AS one, other.unique_key AS other
    FROM used AS one JOIN used AS other
        ON one.complaint_type = other.complaint_type
        AND other.created_date BETWEEN one.created_date - INTERVAL 60 MINUTE AND one.created_date + INTERVAL 60 MINUTE
    WHERE sqrt(pow((one.north - other.north) * 111000, 2) + pow((one.east - other.east) * 84000, 2)) <= 100
), reachable(origin, other) AS (
    SELECT unique_key, unique_key FROM used
    UNION
    SELECT origin, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT origin AS unique_key, first(other ORDER BY created_date, arrival_id) AS incident_key,
       count(*) AS incident_size, min(created_date) AS first_created, max(created_date) AS last_created
FROM reachable JOIN used ON used.unique_key = other
GROUP BY origin
