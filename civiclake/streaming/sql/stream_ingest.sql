SELECT year(created_date)::INTEGER AS created_year, month(created_date)::INTEGER AS created_month,
       * EXCLUDE (page_id, record_index)
FROM page_records
WHERE created_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY created_year, created_month, unique_key ORDER BY page_id DESC, record_index DESC
) = 1
