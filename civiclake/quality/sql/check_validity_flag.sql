SELECT is_response_time_valid,
       coalesce(['negative', 'zero', 'positive'][sign(response_time) + 2], 'missing') AS response_sign,
       count(*) AS n_records, min(response_time) AS min_response_time, max(response_time) AS max_response_time,
       is_response_time_valid AND response_sign = 'negative' AS is_failure
FROM enriched_requests
GROUP BY is_response_time_valid, response_sign
