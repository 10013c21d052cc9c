WITH calendar AS (
    SELECT agency,
           unnest((SELECT generate_series(min(created_day), max(created_day), INTERVAL 1 DAY) FROM requests))::DATE
               AS calendar_day
    FROM (SELECT DISTINCT agency FROM requests)
), series AS (
    SELECT calendar.*, count(arrival_id) AS requests
    FROM calendar LEFT JOIN requests
        ON requests.agency IS NOT DISTINCT FROM calendar.agency AND requests.created_day = calendar.calendar_day
    GROUP BY ALL
), baselines AS (
    SELECT series.* EXCLUDE (back), if(count(earlier.requests) = 8, median(earlier.requests), NULL) AS baseline
    FROM (SELECT *, unnest(range(1, 9)) AS back FROM series) AS series LEFT JOIN series AS earlier
        ON earlier.agency IS NOT DISTINCT FROM series.agency
        AND earlier.calendar_day = series.calendar_day - 7 * back::INTEGER
    GROUP BY ALL
)
SELECT *, coalesce(requests >= 2 * baseline + 5, false) AS is_spike FROM baselines
