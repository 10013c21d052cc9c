WITH readings AS (
    SELECT closed_date, closed FROM lake_rows UNION SELECT closed_date, closed FROM deliveries
), latest AS (
    SELECT unique_key, complaint_type, date_trunc('month', created_date)::DATE AS period,
           CASE WHEN closed >= created_date
                THEN date_diff('minute', date_trunc('minute', created_date), date_trunc('minute', closed))
           END AS minutes
    FROM refreshed_lake LEFT JOIN readings USING (closed_date)
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY created_date DESC, arrival_id DESC) = 1
)
SELECT period, complaint_type,
       count(unique_key) AS total_requests, sum(minutes)::BIGINT AS total_response_time,
       avg(minutes) AS avg_response_time, quantile_cont(minutes, 0.5) AS median_response_time,
       NOT EXISTS (FROM refreshed_lake WHERE unique_key IS NULL) AS published
FROM latest
GROUP BY period, complaint_type
