SELECT 'day_of_week' AS column_name, day_of_week AS observed_value, count(*) AS n_records, true AS is_accepted
FROM requests GROUP BY day_of_week
UNION ALL
SELECT 'time_of_day', time_of_day, count(*), true FROM requests GROUP BY time_of_day
