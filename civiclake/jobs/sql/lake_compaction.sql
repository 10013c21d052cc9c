SELECT year(stored.created_date)::INTEGER AS created_year, month(stored.created_date)::INTEGER AS created_month,
       count(*) AS rows_before,
       count(*) FILTER (stored.unique_key IS NULL OR stored.arrival_id = kept.arrival_id) AS rows_after,
       count(*) FILTER (stored.arrival_id <> kept.arrival_id AND stored.created_date >= period) AS dropped_same_month,
       count(*) FILTER (stored.created_date < period) AS dropped_other_month
FROM request_lake AS stored LEFT JOIN requests AS kept ON stored.unique_key = kept.unique_key
GROUP BY ALL
