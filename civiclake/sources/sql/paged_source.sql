WITH RECURSIVE chosen AS (
    SELECT fetch_id, page_id, page_offset, len(items) AS received, received < page_limit OR received = 0 AS is_last
    FROM usable_pages
    WHERE attempt <= 3
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_offset ORDER BY page_id) = 1
), reached AS (
    SELECT * FROM chosen WHERE page_offset = 0
    UNION ALL
    SELECT chosen.* FROM reached JOIN chosen
        ON chosen.fetch_id = reached.fetch_id AND chosen.page_offset = reached.page_offset + reached.received
    WHERE NOT reached.is_last
), progress AS (
    SELECT fetch_id, count(*) AS pages_read, bool_or(is_last) AS is_complete FROM reached GROUP BY fetch_id
), contents AS (
    SELECT fetch_id, count(*) AS records, count(DISTINCT unique_key) AS keys, max(created_date) AS newest_created
    FROM reached JOIN progress USING (fetch_id) JOIN page_records USING (page_id)
    WHERE is_complete
    GROUP BY fetch_id
)
SELECT fetch_id,
       CASE WHEN is_complete IS NOT TRUE THEN 'failed' WHEN records > 0 THEN 'success' ELSE 'empty' END AS status,
       coalesce(pages_read, 0) AS pages_read, coalesce(records, 0) AS records, coalesce(keys, 0) AS distinct_keys,
       newest_created
FROM (SELECT DISTINCT fetch_id FROM api_pages) LEFT JOIN progress USING (fetch_id) LEFT JOIN contents USING (fetch_id)
