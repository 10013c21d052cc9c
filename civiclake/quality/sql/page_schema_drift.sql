WITH records AS (
    SELECT date_trunc('month', window_start)::DATE AS period, page_id, unnest(items) AS record FROM usable_pages
), totals AS (
    SELECT period, count(*) AS records_total, count(DISTINCT page_id) AS pages FROM records GROUP BY period
), sent AS (
    SELECT period, page_id, field.key AS field_name, field.type <> 'NULL' AS is_filled, false AS is_expected
    FROM records, json_each(record) AS field
), expected AS (
    SELECT period, false AS is_filled, true AS is_expected, unnest([
        'unique_key', 'created_date', 'closed_date', 'agency', 'agency_name', 'complaint_type', 'descriptor',
        'location_type', 'incident_zip', 'incident_address', 'street_name', 'borough', 'status',
        'resolution_action_updated_date', 'community_board', 'open_data_channel_type', 'latitude', 'longitude'
    ]) AS field_name
    FROM totals
)
SELECT period, field_name, bool_or(is_expected) AS is_expected, records_total,
       count(*) FILTER (is_filled) AS records_filled,
       pages - count(DISTINCT page_id) FILTER (is_filled) AS pages_without
FROM (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM expected) JOIN totals USING (period)
GROUP BY period, field_name, records_total, pages
