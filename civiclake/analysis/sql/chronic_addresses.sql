WITH addressed AS (
    SELECT borough, complaint_type, created_day,
           translate(regexp_replace(trim(incident_address, ' '), ' +', ' ', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address
    FROM requests WHERE address <> ''
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY borough) AS borough_size,
           count(complaint_type) OVER (PARTITION BY borough, address, complaint_type) AS type_size,
           created_day - (dense_rank() OVER (PARTITION BY borough, address ORDER BY created_day))::INTEGER AS streak
    FROM addressed
)
SELECT borough, (row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, address))::INTEGER AS position,
       address, count(*) AS requests, count(*) / borough_size AS borough_share,
       count(DISTINCT created_day) AS active_days, max(streak_days) AS longest_streak,
       first(complaint_type ORDER BY type_size DESC, complaint_type) AS top_type
FROM (SELECT *, count(DISTINCT created_day) OVER (PARTITION BY borough, address, streak) AS streak_days FROM marked)
GROUP BY borough, address, borough_size
QUALIFY position <= 20
