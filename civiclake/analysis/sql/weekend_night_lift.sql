WITH days AS (
    SELECT isodow(unnest(generate_series(min(created_day), max(created_day), INTERVAL 1 DAY))) >= 6 AS is_weekend
    FROM requests
), rates AS (
    SELECT *, weekend_night / (SELECT nullif(count(*), 0) FROM days WHERE is_weekend) AS weekend_rate,
           weekday_night / (SELECT nullif(count(*), 0) FROM days WHERE NOT is_weekend) AS weekday_rate
    FROM (
        SELECT complaint_type, count(*) FILTER (is_weekend) AS weekend_night,
               count(*) FILTER (NOT is_weekend) AS weekday_night
        FROM enriched_requests WHERE time_of_day = 'Night' GROUP BY complaint_type
    )
)
SELECT *, weekend_rate / nullif(weekday_rate, 0) AS lift,
       weekend_night / nullif(sum(weekend_night) OVER (), 0) AS weekend_share
FROM rates
