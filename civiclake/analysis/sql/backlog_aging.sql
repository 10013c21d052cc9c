WITH snapshots AS (
    SELECT unnest(generate_series(min(period) + INTERVAL 1 MONTH, max(period), INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM requests
), ages AS (
    SELECT snapshot_date, agency, snapshot_date - created_day AS age
    FROM snapshots JOIN requests ON created_date < snapshot_date AND coalesce(closed, 'infinity') > snapshot_date
)
SELECT snapshot_date, agency, count(*) AS open_requests, count(*) FILTER (age BETWEEN 1 AND 7) AS age_1_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS age_8_30, count(*) FILTER (age BETWEEN 31 AND 90) AS age_31_90,
       count(*) FILTER (age > 90) AS age_over_90, median(age) AS median_age, max(age)::INTEGER AS max_age
FROM ages
GROUP BY ALL
