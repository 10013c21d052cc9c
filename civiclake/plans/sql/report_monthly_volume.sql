SELECT period, count(unique_key) AS total_requests FROM requests GROUP BY period ORDER BY period
