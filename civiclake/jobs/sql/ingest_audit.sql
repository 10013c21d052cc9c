WITH windows AS (
    SELECT greatest(month, TIMESTAMP '2021-10-15') AS batch_start,
           least(month + INTERVAL 1 MONTH, TIMESTAMP '2025-04-15 09:00') AS batch_end
    FROM generate_series(TIMESTAMP '2021-10-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) AS months(month)
)
SELECT batch_start, batch_end, count(created_date) AS records, if(records > 0, 'success', 'empty') AS status,
       coalesce(max(created_date), batch_end)::DATE AS mark
FROM windows LEFT JOIN feed_rows ON created_date > batch_start AND created_date <= batch_end::DATE
GROUP BY batch_start, batch_end
