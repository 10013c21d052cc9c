WITH cells AS (
    SELECT cell_row, cell_col, count(*) AS requests, median(minutes) AS median_response_time FROM located GROUP BY ALL
), summed AS (
    SELECT cells.*, sum(near.requests)::BIGINT AS neighborhood_requests
    FROM cells JOIN cells AS near
        ON abs(near.cell_row - cells.cell_row) <= 1 AND abs(near.cell_col - cells.cell_col) <= 1
    GROUP BY ALL
)
SELECT *, neighborhood_requests * count(*) OVER () >= 18 * sum(requests) OVER () AS is_hotspot FROM summed
