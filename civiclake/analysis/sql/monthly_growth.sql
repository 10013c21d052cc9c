WITH calendar AS (
    SELECT complaint_type,
           unnest((SELECT generate_series(min(period), max(period), INTERVAL 1 MONTH) FROM requests))::DATE
               AS period
    FROM (SELECT DISTINCT complaint_type FROM requests)
), series AS (
    SELECT calendar.*, count(arrival_id) AS requests
    FROM calendar LEFT JOIN requests
        ON requests.complaint_type IS NOT DISTINCT FROM calendar.complaint_type AND requests.period = calendar.period
    GROUP BY ALL
)
SELECT *, requests / nullif(lag(requests, 1) OVER months, 0) AS month_ratio,
       requests / nullif(lag(requests, 12) OVER months, 0) AS year_ratio,
       if(row_number() OVER months >= 12, sum(requests) OVER (months ROWS 11 PRECEDING), NULL)::BIGINT AS trailing_year
FROM series
WINDOW months AS (PARTITION BY complaint_type ORDER BY period)
