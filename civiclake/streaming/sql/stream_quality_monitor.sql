SELECT fetched_at::DATE AS fetch_day, count(*) AS n_rows, count(*) - count(unique_key) AS null_keys,
       count(*) - count(created) AS bad_created, count(*) FILTER (closed < created) AS closed_early,
       count(*) FILTER (borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')) AS bad_borough,
       count(*) FILTER (status NOT IN ('Open', 'Closed', 'Pending', 'Assigned', 'Canceled')) AS bad_status,
       CASE WHEN null_keys + bad_created > 0 THEN 'error'
            WHEN closed_early + bad_borough + bad_status > 0 THEN 'warn'
            ELSE 'pass' END AS verdict
FROM deliveries
GROUP BY fetch_day
