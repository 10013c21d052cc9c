WITH cells AS (
    SELECT *, if(value IS NULL, 0, count(*) OVER (PARTITION BY created_year, column_name, value)) AS frequency
    FROM (SELECT year(created_date)::INTEGER AS created_year, * EXCLUDE (arrival_id, created_date) FROM request_lake)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (created_year))))
)
SELECT created_year, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (value SIMILAR TO ' *') AS n_blank, count(DISTINCT value) AS n_distinct,
       max(length(value))::INTEGER AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
       max(frequency) AS top_count
FROM cells
GROUP BY ALL
