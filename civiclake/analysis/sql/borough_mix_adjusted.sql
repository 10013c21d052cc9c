WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_type) AS weight
    FROM requests WHERE minutes IS NOT NULL AND borough <> 'Unspecified'
), cells AS (
    SELECT borough, weight, count(*) AS size, sum(minutes) AS total, avg(minutes) AS mean, median(minutes) AS middle
    FROM used GROUP BY borough, complaint_type, weight
)
SELECT borough, sum(size)::BIGINT AS valid_requests, sum(total) / sum(size) AS raw_mean,
       sum(weight * mean) / sum(weight) AS adjusted_mean, sum(weight * middle) / sum(weight) AS adjusted_median,
       sum(weight) / (SELECT count(*) FROM used) AS coverage
FROM cells
GROUP BY borough
