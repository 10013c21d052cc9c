SELECT 'borough' AS column_name, borough AS bad_value, count(*) AS n_records FROM requests
WHERE borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') GROUP BY borough
UNION ALL
SELECT 'status', status, count(*) FROM requests
WHERE status NOT IN ('Open', 'Closed', 'Pending', 'Assigned', 'Canceled') GROUP BY status
