WITH used AS (
    SELECT community_board, complaint_type, count(*) OVER (PARTITION BY community_board) AS board_size,
           count(*) OVER (PARTITION BY complaint_type) / count(*) OVER () AS city_share
    FROM requests WHERE is_residential AND complaint_type IS NOT NULL
)
SELECT community_board,
       (row_number() OVER (PARTITION BY community_board ORDER BY count(*) DESC, complaint_type))::INTEGER AS position,
       complaint_type, count(*) AS requests, count(*) / board_size AS board_share,
       board_share / city_share AS location_quotient
FROM used
GROUP BY community_board, complaint_type, board_size, city_share
QUALIFY position <= 5
