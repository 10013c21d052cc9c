SELECT delivery_id, 'unique_key' AS column_name, 'missing' AS problem, unique_key AS raw_value, unique_key
FROM deliveries WHERE unique_key IS NULL
UNION
SELECT delivery_id, 'created_date', if(created_date IS NULL, 'missing', 'unreadable'), created_date, unique_key
FROM deliveries WHERE created IS NULL
UNION
SELECT delivery_id, 'closed_date', 'unreadable', closed_date, unique_key
FROM deliveries WHERE closed IS NULL AND closed_date IS NOT NULL
UNION
SELECT delivery_id, 'resolution_action_updated_date', 'unreadable', resolution_action_updated_date, unique_key
FROM deliveries WHERE updated IS NULL AND resolution_action_updated_date IS NOT NULL
UNION
SELECT delivery_id, 'latitude', 'unreadable', latitude, unique_key
FROM deliveries WHERE latitude NOT SIMILAR TO '-?\d+(\.\d+)?'
UNION
SELECT delivery_id, 'longitude', 'unreadable', longitude, unique_key
FROM deliveries WHERE longitude NOT SIMILAR TO '-?\d+(\.\d+)?'
