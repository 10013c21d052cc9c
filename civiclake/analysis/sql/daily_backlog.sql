WITH used AS (
    SELECT * FROM requests WHERE closed IS NULL OR closed >= created_date
), days AS (
    SELECT unnest(generate_series(min(created_day), max(created_day), INTERVAL 1 DAY))::DATE AS calendar_day FROM used
)
SELECT agency, borough, calendar_day, count(*) FILTER (created_day = calendar_day) AS opened,
       count(*) FILTER (closed_day = calendar_day) AS closed,
       count(*) FILTER (created_day <= calendar_day AND coalesce(closed_day > calendar_day, true)) AS backlog
FROM (
    SELECT agency, borough, created_day, closed::DATE AS closed_day,
           unnest((SELECT list(calendar_day) FROM days)) AS calendar_day
    FROM used
)
GROUP BY ALL
