WITH ranked AS (
    SELECT complaint_type, borough, count(*) OVER (PARTITION BY complaint_type, minutes) AS ties,
           rank() OVER (PARTITION BY complaint_type ORDER BY minutes) + (ties - 1) / 2 AS mid_rank,
           count(*) OVER (PARTITION BY complaint_type) AS n
    FROM requests WHERE minutes IS NOT NULL AND borough <> 'Unspecified'
), boroughs AS (
    SELECT complaint_type, n, borough, count(*) AS size, sum(mid_rank) / count(*) AS mean_rank,
           sum(ties * ties - 1) AS tie_term
    FROM ranked GROUP BY ALL
), tested AS (
    SELECT complaint_type, n, count(*) AS boroughs, first(borough ORDER BY mean_rank DESC, borough) AS slowest_borough,
           CASE WHEN count(*) > 1 THEN 12 / (n * (n + 1)) * sum(size * pow(mean_rank - (n + 1) / 2, 2))
               / nullif(1 - sum(tie_term) / (pow(n, 3) - n), 0) END AS h
    FROM boroughs GROUP BY complaint_type, n
)
SELECT complaint_type, n AS valid_requests, boroughs, if(h < 1e-9, 0, h) AS h_statistic,
       h_statistic / (n - 1) AS epsilon_squared, slowest_borough
FROM tested
