WITH RECURSIVE attempts AS (
    SELECT * FROM api_pages WHERE attempt <= 3
), chosen AS (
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
    SELECT fetch_id, bool_or(is_last) AS is_complete, sum(received)::BIGINT AS received FROM reached GROUP BY fetch_id
), lake AS (
    SELECT fetch_id
    FROM reached JOIN progress USING (fetch_id) JOIN page_records USING (page_id)
    WHERE is_complete AND created_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date_trunc('month', created_date), unique_key ORDER BY page_id DESC, record_index DESC
    ) = 1
), fetches AS (
    SELECT fetch_id,
           count(*) FILTER (attempt > 1) AS retries,
           date_diff('microsecond', min(fetched_at), max(fetched_at)) / 1e6 AS seconds,
           if(is_complete, received, 0) AS records,
           if(is_complete, NULL, coalesce(received, 0)) AS failed_offset
    FROM attempts LEFT JOIN progress USING (fetch_id)
    GROUP BY fetch_id, is_complete, received
), last_attempts AS (
    SELECT fetch_id, page_offset AS failed_offset,
           CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 200 THEN 'bad_body'
                ELSE 'http_' || http_status END AS cause
    FROM attempts
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_offset ORDER BY page_id DESC) = 1
)
SELECT fetch_id,
       CASE WHEN failed_offset IS NOT NULL THEN 'failed' WHEN records > 0 THEN 'success' ELSE 'empty' END AS status,
       records, (SELECT count(*) FROM lake WHERE lake.fetch_id = fetches.fetch_id) AS stored, retries, seconds,
       failed_offset, CASE WHEN failed_offset IS NOT NULL THEN coalesce(cause, 'no_answer') END AS cause
FROM fetches LEFT JOIN last_attempts USING (fetch_id, failed_offset)
