WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM request_feed WHERE unique_key IS NOT NULL AND status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY unique_key ORDER BY fetched_at, delivery_id)
), moves AS (
    SELECT unique_key, agency, lag(status) OVER fetched AS from_status, status AS to_status,
           date_diff('minute', lag(fetched_at) OVER fetched, fetched_at) AS wait
    FROM starts
    WINDOW fetched AS (PARTITION BY unique_key ORDER BY fetched_at, delivery_id)
)
SELECT agency, from_status, to_status, count(*) AS transitions, count(DISTINCT unique_key) AS requests,
       median(wait) AS median_wait_minutes
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
