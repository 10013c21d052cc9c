WITH versions AS (
    SELECT unique_key, created_date, 'stored' AS origin FROM request_lake
    UNION ALL
    SELECT unique_key, created_date, if(created_date > (SELECT mark - 30 FROM saved), 'refetched', 'missed')
    FROM (SELECT DISTINCT * FROM feed_rows)
), months AS (
    SELECT date_trunc('month', created_date)::DATE AS period,
           count(*) FILTER (origin = 'stored') AS rows_before,
           count(*) FILTER (origin = 'refetched') AS refetched,
           count(*) FILTER (origin = 'missed') AS missed,
           count(DISTINCT [unique_key]) FILTER (origin <> 'missed') AS keys
    FROM versions
    GROUP BY period
)
SELECT * EXCLUDE (keys), if(refetched > 0, keys, rows_before) AS rows_after, rows_after AS rows_after_replay
FROM months
