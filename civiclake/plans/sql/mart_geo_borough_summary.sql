SELECT borough, complaint_type,
       count(unique_key) AS total_requests, sum(minutes)::BIGINT AS total_response_time,
       avg(minutes) AS avg_response_time, quantile_cont(minutes, 0.5) AS median_response_time
FROM requests
GROUP BY ALL
