WITH routes AS (
    SELECT complaint_type, agency, count(*) AS requests, median(minutes) AS median_response_time,
           count(*) / sum(count(*)) OVER (PARTITION BY complaint_type) AS type_share
    FROM requests WHERE complaint_type IS NOT NULL AND agency IS NOT NULL
    GROUP BY complaint_type, agency
), usual AS (
    SELECT DISTINCT ON (complaint_type) * FROM routes ORDER BY requests DESC, agency
)
SELECT routes.*, usual.agency AS usual_agency, usual.median_response_time AS usual_median_response_time
FROM routes JOIN usual USING (complaint_type)
WHERE routes.agency <> usual.agency
