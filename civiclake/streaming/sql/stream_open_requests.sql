WITH versions AS (
    SELECT unique_key, created_date, agency, borough, status, closed, NULL AS delivery_id FROM requests
    UNION
    SELECT unique_key, created, agency, borough, status, closed, delivery_id FROM deliveries WHERE created IS NOT NULL
)
SELECT unique_key, created_date, agency, borough, status,
       count(delivery_id) OVER (PARTITION BY unique_key) AS deliveries,
       created_date < TIMESTAMP '2025-04-15 09:00' - INTERVAL 30 DAY AS is_overdue
FROM versions
WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY delivery_id DESC NULLS LAST) = 1 AND closed IS NULL
