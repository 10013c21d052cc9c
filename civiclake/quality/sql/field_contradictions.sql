SELECT agency, count(*) AS requests,
       count(*) FILTER (status = 'Closed' AND closed IS NULL) AS closed_without_date,
       count(closed) FILTER (status NOT IN ('Closed', 'Canceled')) AS dated_but_not_closed,
       count(*) FILTER (
           borough <> 'Unspecified' AND NOT is_unresolved
           AND NOT ends_with(community_board, ' ' || upper(regexp_replace(trim(borough, ' '), ' +', ' ', 'g')))
       ) AS board_in_other_borough
FROM requests
GROUP BY agency
