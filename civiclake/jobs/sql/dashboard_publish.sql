WITH listed(dataset, position, label, total_requests, median_response_time) AS (
    SELECT 'report_totals', 1, 'all', sum((unique_key IS NOT NULL)::INTEGER)::BIGINT, NULL::DOUBLE FROM requests
    UNION ALL
    SELECT 'report_monthly_volume', row_number() OVER (ORDER BY period), period::VARCHAR, count(unique_key), NULL
    FROM requests GROUP BY period
    UNION ALL
    SELECT 'report_weekday_pivot', row_number() OVER (ORDER BY min(isodow(created_date))), day_of_week,
           count(unique_key), NULL
    FROM requests GROUP BY day_of_week
    UNION ALL
    SELECT 'report_borough_ranking', row_number() OVER (ORDER BY median(minutes) NULLS LAST, borough), borough,
           count(unique_key), median(minutes)
    FROM requests WHERE borough <> 'Unspecified' GROUP BY borough
    UNION ALL
    SELECT 'report_board_ranking', row_number() OVER (ORDER BY median(minutes) NULLS LAST, community_board),
           community_board, count(unique_key), median(minutes)
    FROM requests WHERE is_residential GROUP BY community_board
)
SELECT * REPLACE (position::INTEGER AS position), NOT EXISTS (FROM request_lake WHERE unique_key IS NULL) AS published
FROM listed
