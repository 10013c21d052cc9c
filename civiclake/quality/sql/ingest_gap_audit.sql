WITH days AS (
    SELECT unnest(generate_series(min(created_date)::DATE, max(created_date)::DATE, INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM request_lake
), stored AS (
    SELECT calendar_day, count(created_date) AS lake_rows, count(DISTINCT unique_key) AS distinct_keys
    FROM days LEFT JOIN request_lake ON created_date::DATE = calendar_day
    GROUP BY calendar_day
)
SELECT calendar_day, lake_rows, distinct_keys, count(*) FILTER (status = 'success') AS success_batches,
       count(*) FILTER (status = 'empty') AS empty_batches, count(*) FILTER (status = 'failed') AS failed_batches,
       success_batches = 0 AS is_gap
FROM stored LEFT JOIN ingest_log ON batch_start::DATE <= calendar_day AND batch_end::DATE > calendar_day
GROUP BY calendar_day, lake_rows, distinct_keys
