SELECT
    state,
    count(*) AS accidents,
    avg(severity) AS avg_severity,
    avg((severity >= 3)::INT) AS severe_ratio
FROM accidents
GROUP BY state
