SELECT day_of_week, day_sort, counts['Morning'] AS morning, counts['Afternoon'] AS afternoon,
       counts['Evening'] AS evening, counts['Night'] AS night
FROM (
    SELECT day_of_week, day_sort, map_from_entries(list((time_of_day, keyed))) AS counts
    FROM (
        SELECT day_of_week, isodow(created_date)::INTEGER AS day_sort, time_of_day, count(unique_key) AS keyed
        FROM requests GROUP BY ALL
    )
    GROUP BY ALL
)
ORDER BY day_sort
