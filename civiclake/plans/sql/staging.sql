SELECT * EXCLUDE (response_time, is_response_time_valid, day_of_week, time_of_day, is_weekend)
FROM enriched_requests
