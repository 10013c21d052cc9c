SELECT * FROM enriched_requests
