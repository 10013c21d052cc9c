WITH spellings AS (
    SELECT complaint_type, count(*) AS requests,
           translate(regexp_replace(trim(complaint_type, ' '), ' +', ' ', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_form
    FROM requests WHERE complaint_type IS NOT NULL GROUP BY complaint_type
), labels AS (
    SELECT normal_form, first(complaint_type ORDER BY requests DESC, complaint_type) AS canonical_type,
           sum(requests)::BIGINT AS group_requests, count(*) AS spellings
    FROM spellings GROUP BY normal_form
)
SELECT complaint_type, normal_form, canonical_type, requests, group_requests, labels.spellings
FROM spellings JOIN labels USING (normal_form)
