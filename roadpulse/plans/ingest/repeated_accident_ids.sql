SELECT
    fields[1] AS id,
    count(*) AS copies,
    count(DISTINCT line) AS versions,
    count(DISTINCT file_name) AS files,
    count(DISTINCT fields[3]) AS severities,
    min(line_id) AS first_line_id,
    max(line_id) AS last_line_id
FROM {{split_lines}}
WHERE shape = 'well_formed' AND fields[1] IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
