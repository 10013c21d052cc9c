WITH durations AS (
    SELECT agency, date_sub('hour', created_date, least(closed, TIMESTAMP '2024-12-29 09:00')) AS duration_hours,
           closed <= TIMESTAMP '2024-12-29 09:00' AS is_closed
    FROM requests
    WHERE created_date <= TIMESTAMP '2024-12-29 09:00' AND (closed IS NULL OR closed >= created_date)
), steps AS (
    SELECT agency, duration_hours, at_risk, count(*) AS closed
    FROM (SELECT *, count(*) OVER (PARTITION BY agency ORDER BY duration_hours DESC) AS at_risk FROM durations)
    WHERE is_closed
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY agency ORDER BY duration_hours) AS survival FROM steps
