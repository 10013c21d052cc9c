WITH
-- The raw rows with their readable times and numbers; unreadable text is null.
lake_rows AS (
    SELECT *,
           CASE WHEN closed_date SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                 AND closed_date >= '0001' THEN try_cast(closed_date AS TIMESTAMP) END AS closed,
           CASE WHEN resolution_action_updated_date
                    SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                 AND resolution_action_updated_date >= '0001'
                THEN try_cast(resolution_action_updated_date AS TIMESTAMP) END AS updated,
           CASE WHEN latitude SIMILAR TO '-?\d+(\.\d+)?' THEN latitude END AS latitude_text,
           CASE WHEN longitude SIMILAR TO '-?\d+(\.\d+)?' THEN longitude END AS longitude_text
    FROM request_lake
),
deliveries AS (
    SELECT *,
           CASE WHEN created_date SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                 AND created_date >= '0001' THEN try_cast(created_date AS TIMESTAMP) END AS created,
           CASE WHEN closed_date SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                 AND closed_date >= '0001' THEN try_cast(closed_date AS TIMESTAMP) END AS closed,
           CASE WHEN resolution_action_updated_date
                    SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                 AND resolution_action_updated_date >= '0001'
                THEN try_cast(resolution_action_updated_date AS TIMESTAMP) END AS updated
    FROM request_feed
),
-- The deliveries that can be filed, in the layout of the lake.
feed_rows AS (
    SELECT delivery_id AS arrival_id,
           * EXCLUDE (delivery_id, fetched_at, created, closed, updated) REPLACE (created AS created_date)
    FROM deliveries
    WHERE created IS NOT NULL
),
saved AS (
    SELECT max(last_created_date) AS mark FROM ingest_checkpoint
),
-- The lake after the daily load of 2025-04-15.
refreshed_lake AS (
    SELECT * EXCLUDE (is_new)
    FROM (
        SELECT *, false AS is_new FROM request_lake
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM feed_rows
        WHERE created_date > (SELECT mark FROM saved) AND created_date <= TIMESTAMP '2025-04-15'
    )
    QUALIFY NOT bool_or(is_new) OVER (PARTITION BY date_trunc('month', created_date))
        OR row_number() OVER (
            PARTITION BY date_trunc('month', created_date), unique_key ORDER BY is_new DESC, arrival_id DESC
        ) = 1
),
-- The current version of each request. `minutes` is null unless the response time is valid.
requests AS (
    SELECT *,
           created_date::DATE AS created_day,
           date_trunc('month', created_date)::DATE AS period,
           date_diff('minute', date_trunc('minute', created_date), date_trunc('minute', closed)) AS response_time,
           CASE WHEN closed >= created_date THEN response_time END AS minutes,
           dayname(created_date) AS day_of_week,
           CASE WHEN hour(created_date) < 5 OR hour(created_date) > 20 THEN 'Night'
                WHEN hour(created_date) < 12 THEN 'Morning'
                WHEN hour(created_date) < 17 THEN 'Afternoon'
                ELSE 'Evening' END AS time_of_day,
           coalesce(contains(community_board, 'Unspecified'), true) AS is_unresolved,
           NOT is_unresolved
               AND community_board
                   NOT SIMILAR TO '2[6-8] BRONX|5[56] BROOKLYN|64 MANHATTAN|8[0-4] QUEENS|95 STATEN ISLAND'
               AS is_residential
    FROM lake_rows
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY created_date DESC, arrival_id DESC) = 1
),
enriched_requests AS (
    SELECT unique_key, created_date, closed AS closed_date, agency, agency_name, complaint_type, descriptor,
           location_type, incident_zip, incident_address, street_name, borough, status,
           updated AS resolution_action_updated_date, community_board, open_data_channel_type,
           try_cast(latitude_text AS DOUBLE)::FLOAT AS latitude, try_cast(longitude_text AS DOUBLE)::FLOAT AS longitude,
           response_time, minutes IS NOT NULL AS is_response_time_valid, day_of_week, time_of_day,
           isodow(created_date) >= 6 AS is_weekend
    FROM requests
),
located AS (
    SELECT *,
           latitude_text::DOUBLE AS north,
           longitude_text::DOUBLE AS east,
           floor(try_cast(latitude_text AS DECIMAL(28, 25)) * 200)::INTEGER AS cell_row,
           floor(try_cast(longitude_text AS DECIMAL(28, 25)) * 200)::INTEGER AS cell_col
    FROM requests
    WHERE abs(try_cast(latitude_text AS DECIMAL(28, 25))) <= 90
      AND abs(try_cast(longitude_text AS DECIMAL(28, 25))) <= 180
),
usable_pages AS (
    SELECT * FROM (
        SELECT *,
               CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END
                   AS items
        FROM api_pages
        WHERE http_status = 200
    )
    WHERE len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
),
page_records AS (
    SELECT * REPLACE (
           CASE WHEN created_date SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                 AND created_date >= '0001' THEN try_cast(created_date AS TIMESTAMP) END AS created_date
    )
    FROM (
        SELECT page_id,
               (place - 1)::INTEGER AS record_index,
               record ->> 'unique_key' AS unique_key,
               record ->> 'created_date' AS created_date,
               record ->> 'closed_date' AS closed_date,
               record ->> 'agency' AS agency,
               record ->> 'agency_name' AS agency_name,
               record ->> 'complaint_type' AS complaint_type,
               record ->> 'descriptor' AS descriptor,
               record ->> 'location_type' AS location_type,
               record ->> 'incident_zip' AS incident_zip,
               record ->> 'incident_address' AS incident_address,
               record ->> 'street_name' AS street_name,
               record ->> 'borough' AS borough,
               record ->> 'status' AS status,
               record ->> 'resolution_action_updated_date' AS resolution_action_updated_date,
               record ->> 'community_board' AS community_board,
               record ->> 'open_data_channel_type' AS open_data_channel_type,
               record ->> 'latitude' AS latitude,
               record ->> 'longitude' AS longitude
        FROM (SELECT page_id, unnest(items) AS record, generate_subscripts(items, 1) AS place FROM usable_pages)
    )
)
