SELECT unique_key, created_date, day_of_week, time_of_day, is_weekend FROM enriched_requests
