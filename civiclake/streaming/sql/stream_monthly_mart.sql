WITH latest AS (
    SELECT date_trunc('month', created)::DATE AS period, complaint_type,
           CASE WHEN closed >= created
                THEN date_diff('minute', date_trunc('minute', created), date_trunc('minute', closed))
           END AS minutes
    FROM deliveries
    WHERE unique_key IS NOT NULL AND created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY created DESC, delivery_id DESC) = 1
)
SELECT period, complaint_type, count(*) AS total_requests, count(minutes) AS valid_requests,
       sum(minutes)::BIGINT AS total_response_time, avg(minutes) AS avg_response_time
FROM latest
GROUP BY ALL
