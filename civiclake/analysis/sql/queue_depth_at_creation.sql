SELECT arriving.unique_key, arriving.agency, arriving.borough,
       count(ahead.arrival_id) FILTER (coalesce(ahead.closed > arriving.created_date, true)) AS open_ahead,
       count(*) FILTER (ahead.created_date >= arriving.created_date - INTERVAL 24 HOUR) AS arrivals_last_day,
       arriving.minutes AS valid_minutes
FROM requests AS arriving LEFT JOIN requests AS ahead
    ON ahead.agency IS NOT DISTINCT FROM arriving.agency AND ahead.borough IS NOT DISTINCT FROM arriving.borough
    AND ahead.created_date < arriving.created_date
GROUP BY ALL
