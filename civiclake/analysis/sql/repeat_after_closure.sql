WITH gaps AS (
    SELECT closure.complaint_type,
           date_diff('minute', date_trunc('minute', closure.closed), date_trunc('minute', min(again.created_date)))
               AS gap
    FROM requests AS closure LEFT JOIN requests AS again
        ON again.complaint_type = closure.complaint_type AND again.incident_address = closure.incident_address
        AND again.created_date > closure.closed AND again.created_date <= closure.closed + INTERVAL 30 DAY
    WHERE closure.minutes IS NOT NULL AND closure.complaint_type IS NOT NULL AND closure.incident_address IS NOT NULL
    GROUP BY closure.arrival_id, closure.complaint_type, closure.closed
)
SELECT complaint_type, count(*) AS closures, count(gap) AS recurred, count(gap) / count(*) AS recurrence_rate,
       median(gap) AS median_gap_minutes
FROM gaps
GROUP BY complaint_type
