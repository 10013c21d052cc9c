WITH arrivals AS (
    SELECT (fetched_at::DATE - created::DATE)::INTEGER AS lag_days,
           CASE WHEN delivery_id = min(delivery_id) OVER (PARTITION BY unique_key)
                 AND NOT EXISTS (FROM request_lake WHERE request_lake.unique_key = delivered.unique_key)
                THEN 'new' ELSE 'update' END AS kind
    FROM (SELECT DISTINCT * FROM deliveries WHERE unique_key IS NOT NULL AND created IS NOT NULL) AS delivered
)
SELECT kind, lag_days, count(*) AS deliveries, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY kind ORDER BY lag_days) AS share FROM arrivals)
GROUP BY ALL
