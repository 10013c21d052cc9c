WITH placed AS (
    SELECT *, avg(minutes) OVER peers AS expected,
           (rank() OVER (peers ORDER BY minutes) - 1 + count(*) OVER (PARTITION BY complaint_type, minutes) / 2)
               / count(*) OVER peers AS percentile
    FROM requests WHERE minutes IS NOT NULL
    WINDOW peers AS (PARTITION BY complaint_type)
)
SELECT community_board, count(*) AS valid_requests, sum(minutes) / nullif(sum(expected), 0) AS observed_over_expected,
       avg(percentile) AS mean_percentile, count(*) FILTER (percentile > 0.5) AS slower_than_median
FROM placed
WHERE is_residential
GROUP BY community_board
