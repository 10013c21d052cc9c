SELECT asking.unique_key, asking.incident_zip, voter.community_board AS proposed_board,
       count(voter.arrival_id) AS votes,
       nullif(count(voter.arrival_id), 0) / sum(count(*)) OVER (PARTITION BY asking.unique_key) AS vote_share
FROM (SELECT * FROM requests WHERE is_unresolved) AS asking
LEFT JOIN (
    SELECT * FROM requests WHERE NOT is_unresolved AND incident_zip SIMILAR TO '[0-9]{5}' AND incident_zip <> '00000'
) AS voter
    ON voter.incident_zip = asking.incident_zip
    AND (coalesce(asking.borough, 'Unspecified') = 'Unspecified' OR voter.borough = asking.borough)
GROUP BY asking.unique_key, asking.incident_zip, voter.community_board
QUALIFY row_number() OVER (PARTITION BY asking.unique_key ORDER BY votes DESC, proposed_board) = 1
