SELECT row_number() OVER (ORDER BY created_date, arrival_id) AS position,
       date_trunc('month', created_date - INTERVAL 1 MICROSECOND)::TIMESTAMP AS batch_start, *
FROM request_lake
WHERE created_date > TIMESTAMP '2023-01-01' AND created_date <= TIMESTAMP '2024-12-29'
QUALIFY position <= 5000
