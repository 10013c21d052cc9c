SELECT * FROM request_lake
WHERE arrival_id IN (SELECT arrival_id FROM requests)
