WITH versions AS (
    SELECT unique_key, created_date, closed, complaint_type, arrival_id, false AS is_new FROM requests
    UNION ALL
    SELECT unique_key, created, closed, complaint_type, delivery_id, true FROM deliveries WHERE created IS NOT NULL
), latest AS (
    SELECT *, date_trunc('month', created_date)::DATE AS period,
           CASE WHEN closed >= created_date
                THEN date_diff('minute', date_trunc('minute', created_date), date_trunc('minute', closed))
           END AS minutes
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY created_date DESC, is_new DESC, arrival_id DESC) = 1
), left_behind AS (
    SELECT old.period, old.complaint_type
    FROM requests AS old JOIN latest ON old.unique_key IS NOT DISTINCT FROM latest.unique_key
    WHERE latest.is_new
)
SELECT period, complaint_type,
       count(unique_key) AS total_requests, sum(minutes)::BIGINT AS total_response_time,
       avg(minutes) AS avg_response_time, quantile_cont(minutes, 0.5) AS median_response_time,
       bool_or(is_new) OR EXISTS (
           FROM left_behind AS cell
           WHERE cell.period = latest.period AND cell.complaint_type IS NOT DISTINCT FROM latest.complaint_type
       ) AS refreshed
FROM latest
GROUP BY period, complaint_type
