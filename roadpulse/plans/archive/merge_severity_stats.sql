SELECT
    if(state IS NULL, 'all', if(year IS NULL, 'state', 'state_year')) AS level,
    state, year,
    count(*) AS accidents,
    sum(severity)::BIGINT AS severity_sum,
    count(*) FILTER (severity >= 3) AS severe,
    avg(severity) AS avg_severity,
    avg((severity >= 3)::INT) AS severe_ratio
FROM (SELECT state, year(start_time)::INT AS year, severity FROM accidents)
GROUP BY ROLLUP (state, year)
