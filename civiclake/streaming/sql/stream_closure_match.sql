WITH keyed AS (
    SELECT DISTINCT * FROM deliveries WHERE unique_key IS NOT NULL
)
SELECT opening.delivery_id AS open_delivery_id, closing.delivery_id AS close_delivery_id, opening.unique_key,
       opening.agency, opening.fetched_at AS open_fetched_at, closing.closed AS closed_date,
       date_sub('second', opening.fetched_at, closing.fetched_at) AS wait_seconds
FROM keyed AS opening LEFT JOIN keyed AS closing
    ON closing.unique_key = opening.unique_key AND closing.closed IS NOT NULL
    AND closing.delivery_id > opening.delivery_id
    AND closing.fetched_at BETWEEN opening.fetched_at AND opening.fetched_at + INTERVAL 7 DAY
WHERE opening.closed IS NULL
