SELECT (row_number() OVER (ORDER BY quantile_cont(minutes, 0.5) NULLS LAST, community_board))::INTEGER AS position,
       community_board,
       count(unique_key) AS total_requests, sum(minutes)::BIGINT AS total_response_time,
       avg(minutes) AS avg_response_time, quantile_cont(minutes, 0.5) AS median_response_time
FROM requests
WHERE is_residential
GROUP BY community_board
