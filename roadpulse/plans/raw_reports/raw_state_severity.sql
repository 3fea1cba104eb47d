WITH lines AS (
    SELECT state, try_cast(regexp_extract(severity, '^ *([+-]?\d+) *$', 1) AS INT) AS severity
    FROM {{parse_accident_csv}}
)
SELECT
    state,
    count(*) AS accidents,
    avg(severity) AS avg_severity,
    count(*) FILTER (severity >= 3) / count(*) AS severe_ratio
FROM lines
GROUP BY state
