SELECT 'mart_geo_borough_overall' AS table_name, count(DISTINCT borough) AS row_count,
       'borough,total_requests,avg_response_time,median_response_time' AS header
FROM requests WHERE borough <> 'Unspecified'
UNION ALL
SELECT table_name, row_count, keys || ',total_requests,total_response_time,avg_response_time,median_response_time'
FROM (
    SELECT 'mart_geo_borough_summary', count(DISTINCT (borough, complaint_type)), 'borough,complaint_type' FROM requests
    UNION ALL
    SELECT 'mart_geo_community_board', count(DISTINCT community_board), 'community_board'
    FROM requests WHERE is_residential
    UNION ALL
    SELECT 'mart_time_monthly_volume', count(DISTINCT (period, complaint_type)),
           'month_name,month_number,year,period,complaint_type'
    FROM requests
    UNION ALL
    SELECT 'mart_time_weekday_hour', count(DISTINCT (time_of_day, day_of_week, complaint_type)),
           'time_of_day,day_of_week,complaint_type'
    FROM requests
) AS marts(table_name, row_count, keys)
UNION ALL
SELECT 'int_requests', count(*),
       'unique_key,created_date,closed_date,agency,agency_name,complaint_type,descriptor,location_type,incident_zip,'
       || 'incident_address,street_name,borough,status,resolution_action_updated_date,community_board,'
       || 'open_data_channel_type,latitude,longitude,'
       || 'response_time,is_response_time_valid,day_of_week,time_of_day,is_weekend'
FROM requests
