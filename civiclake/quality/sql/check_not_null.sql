WITH raw AS (
    SELECT 'request_lake' AS source_table, arrival_id AS row_id, unique_key, created_date FROM request_lake
    UNION
    SELECT 'request_feed', delivery_id, unique_key, created FROM deliveries
), layers AS (
    SELECT 'raw' AS layer, * FROM raw
    UNION ALL
    SELECT 'staging', * FROM raw
    QUALIFY row_number() OVER (
        PARTITION BY unique_key ORDER BY created_date DESC NULLS LAST, source_table = 'request_lake', row_id DESC
    ) = 1
)
SELECT layer, 'unique_key' AS column_name, * EXCLUDE (layer) FROM layers WHERE unique_key IS NULL
UNION ALL
SELECT layer, 'created_date', * EXCLUDE (layer) FROM layers WHERE created_date IS NULL
