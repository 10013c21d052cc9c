SELECT borough, count(unique_key) AS total_requests,
       avg(minutes) AS avg_response_time, quantile_cont(minutes, 0.5) AS median_response_time
FROM requests
WHERE borough <> 'Unspecified'
GROUP BY ALL
