WITH delivered AS (
    SELECT * FROM feed_rows WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY arrival_id DESC) = 1
), stored AS (
    SELECT * FROM request_lake WHERE arrival_id IN (SELECT arrival_id FROM requests)
), compared AS (
    SELECT unique_key, stored.arrival_id IS NULL AS is_new, stored.status AS old_status, delivered.status AS new_status,
           date_trunc('month', stored.created_date) <> date_trunc('month', delivered.created_date) AS moved,
           to_json(stored) AS old_row, to_json(delivered) AS new_row
    FROM delivered LEFT JOIN stored USING (unique_key)
)
SELECT unique_key,
       CASE WHEN is_new THEN 'insert' WHEN differing = [] THEN 'unchanged' ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN array_to_string(differing, ',') END AS changed_columns,
       old_status, new_status, coalesce(moved, false) AS moved_month
FROM (
    SELECT *, [
        name FOR name IN json_keys(new_row)
        IF name <> 'arrival_id' AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
    ] AS differing
    FROM compared
)
