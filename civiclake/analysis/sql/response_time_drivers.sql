WITH measured AS (
    SELECT ln(1 + minutes) - avg(ln(1 + minutes)) OVER () AS y,
           ln(1 + minutes) - avg(ln(1 + minutes)) OVER (PARTITION BY complaint_type) AS residual,
           complaint_type, agency, borough, community_board, location_type, open_data_channel_type,
           day_of_week AS weekday, hour(created_date)::VARCHAR AS hour, monthname(created_date) AS month
    FROM requests WHERE minutes IS NOT NULL
), levels AS (
    SELECT factor, count(*) * pow(avg(y), 2) AS between_y, sum(y * y) AS total_y,
           count(*) * pow(avg(residual), 2) AS between_residual, sum(residual * residual) AS total_residual
    FROM measured UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (y, residual))))
    GROUP BY factor, level
), shares AS (
    SELECT factor, count(total_y) AS levels,
           if(sum(total_y) >= 1e-12, sum(between_y) / sum(total_y), NULL) AS alone,
           if(sum(total_residual) >= 1e-12, sum(between_residual) / sum(total_residual), NULL) AS within_type
    FROM unnest([
        'complaint_type', 'agency', 'borough', 'community_board', 'location_type', 'open_data_channel_type',
        'weekday', 'hour', 'month'
    ]) AS factors(factor) LEFT JOIN levels USING (factor)
    GROUP BY factor
)
SELECT factor, levels, if(alone < 1e-12, 0, alone) AS explained_share,
       if(within_type < 1e-12, 0, within_type) AS explained_within_type
FROM shares
