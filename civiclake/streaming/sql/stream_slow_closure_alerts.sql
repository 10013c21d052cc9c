WITH thresholds AS (
    SELECT complaint_type, list(minutes ORDER BY minutes)[(9 * count(*) + 9) // 10] AS threshold_minutes
    FROM requests WHERE minutes IS NOT NULL GROUP BY complaint_type HAVING count(*) >= 20
)
SELECT DISTINCT unique_key, complaint_type,
       date_diff('minute', date_trunc('minute', created), date_trunc('minute', closed)) AS response_time,
       threshold_minutes
FROM deliveries JOIN thresholds USING (complaint_type)
WHERE unique_key IS NOT NULL AND closed >= created AND response_time > threshold_minutes
