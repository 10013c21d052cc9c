SELECT page_records.*
FROM page_records JOIN api_pages USING (page_id)
WHERE created_date > window_start AND created_date <= window_end
