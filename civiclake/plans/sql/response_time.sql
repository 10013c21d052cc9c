SELECT unique_key, created_date, closed_date, response_time, is_response_time_valid FROM enriched_requests
