SELECT later.unique_key, later.complaint_type, earlier.unique_key AS earlier_key,
       date_sub('second', earlier.created_date, later.created_date) AS gap_seconds,
       sqrt(pow((later.north - earlier.north) * 111000, 2) + pow((later.east - earlier.east) * 84000, 2))
           AS distance_metres
FROM located AS later JOIN located AS earlier
    ON later.complaint_type = earlier.complaint_type
    AND earlier.created_date BETWEEN later.created_date - INTERVAL 60 MINUTE AND later.created_date
WHERE (earlier.created_date < later.created_date OR earlier.arrival_id < later.arrival_id)
  AND later.unique_key IS NOT NULL AND earlier.unique_key IS NOT NULL AND distance_metres <= 100
QUALIFY row_number() OVER (
    PARTITION BY later.unique_key ORDER BY earlier.created_date DESC, earlier.arrival_id DESC
) = 1
