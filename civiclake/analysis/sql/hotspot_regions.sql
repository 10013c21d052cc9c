WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY agency, cell_row, cell_col) AS id
    FROM (SELECT agency, cell_row, cell_col, count(*) AS requests FROM located GROUP BY ALL)
    QUALIFY requests > avg(requests) OVER (PARTITION BY agency)
), touching AS MATERIALIZED (
    SELECT one.id AS one, other.id AS other
    FROM dense AS one JOIN dense AS other ON one.agency IS NOT DISTINCT FROM other.agency
        AND abs(one.cell_row - other.cell_row) <= 1 AND abs(one.cell_col - other.cell_col) <= 1
), reachable(id, other) AS (
    SELECT id, id FROM dense
    UNION
    SELECT id, touching.other FROM reachable JOIN touching ON touching.one = reachable.other
)
SELECT dense.agency, dense.cell_row, dense.cell_col, dense.requests,
       arg_min(member.cell_row, member.id) AS region_row, arg_min(member.cell_col, member.id) AS region_col,
       count(*) AS region_cells, sum(member.requests)::BIGINT AS region_requests
FROM dense JOIN reachable USING (id) JOIN dense AS member ON member.id = reachable.other
GROUP BY ALL
