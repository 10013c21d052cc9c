SELECT *, if(p50 IS NULL, NULL, rank() OVER (PARTITION BY period ORDER BY p50 NULLS LAST))::INTEGER AS speed_rank
FROM (
    SELECT agency, period, count(*) AS requests, count(minutes) AS valid_requests,
           count(*) FILTER (minutes <= 1440) AS within_day, count(*) FILTER (minutes <= 10080) AS within_week,
           count(*) FILTER (minutes <= 43200) AS within_month,
           quantile_cont(minutes, 0.5) AS p50, quantile_cont(minutes, 0.9) AS p90, quantile_cont(minutes, 0.99) AS p99
    FROM requests
    GROUP BY ALL
)
