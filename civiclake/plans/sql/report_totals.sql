SELECT count(DISTINCT borough) AS boroughs, sum((unique_key IS NOT NULL)::INTEGER)::BIGINT AS total_requests
FROM requests
