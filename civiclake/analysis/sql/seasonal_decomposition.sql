WITH calendar AS (
    SELECT agency,
           unnest((SELECT generate_series(min(period), max(period), INTERVAL 1 MONTH) FROM requests))::DATE
               AS period
    FROM (SELECT DISTINCT agency FROM requests)
), series AS (
    SELECT calendar.*, count(arrival_id) AS requests
    FROM calendar LEFT JOIN requests
        ON requests.agency IS NOT DISTINCT FROM calendar.agency AND requests.period = calendar.period
    GROUP BY ALL
), trends AS (
    SELECT series.*, CASE WHEN count(*) = 13 THEN
               sum(near.requests / if(abs(date_diff('month', near.period, series.period)) = 6, 24, 12)) END AS trend
    FROM series JOIN series AS near
        ON near.agency IS NOT DISTINCT FROM series.agency AND abs(date_diff('month', near.period, series.period)) <= 6
    GROUP BY ALL
), factors AS (
    SELECT agency, month(period) AS month, avg(requests / trend) AS factor FROM trends WHERE trend > 0 GROUP BY ALL
), indexes AS (
    SELECT agency, month, factor / nullif(avg(factor) OVER (PARTITION BY agency), 0) AS seasonal_index
    FROM factors QUALIFY count(*) OVER (PARTITION BY agency) = 12
)
SELECT trends.*, seasonal_index, requests / nullif(seasonal_index, 0) AS adjusted,
       adjusted / nullif(trend, 0) AS remainder
FROM trends LEFT JOIN indexes ON indexes.agency IS NOT DISTINCT FROM trends.agency AND month = month(period)
