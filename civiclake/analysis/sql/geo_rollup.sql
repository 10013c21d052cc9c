SELECT year(created_date)::INTEGER AS created_year,
       CASE grouping(borough, community_board) WHEN 0 THEN 'board' WHEN 1 THEN 'borough' ELSE 'city' END AS geo_level,
       borough, community_board,
       count(unique_key) AS total_requests, sum(minutes)::BIGINT AS total_response_time,
       avg(minutes) AS avg_response_time, quantile_cont(minutes, 0.5) AS median_response_time
FROM requests
GROUP BY created_year, ROLLUP (borough, community_board)
