WITH delivered AS (
    SELECT * FROM deliveries WHERE created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY delivery_id DESC) = 1
)
SELECT agency, count(*) AS missed_closures,
       median(date_diff('minute', date_trunc('minute', created), date_trunc('minute', closed))) AS median_response_time,
       ((SELECT mark FROM saved) - (min(created) - INTERVAL 1 MICROSECOND)::DATE)::INTEGER AS lookback_days_needed
FROM delivered
WHERE closed >= created AND created <= (SELECT mark FROM saved)
  AND unique_key IN (SELECT unique_key FROM requests WHERE closed IS NULL)
GROUP BY agency
