SELECT * EXCLUDE (arrival_id) FROM request_lake WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (intake_desk) FROM request_archive
