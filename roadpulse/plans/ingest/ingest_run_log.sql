WITH counts AS (
    SELECT
        (SELECT count(*) FROM accident_lines WHERE NOT starts_with(line, 'ID,')) AS raw_rows,
        count(*) AS curated_rows,
        count(*) FILTER (severity = 1) AS severity_1,
        count(*) FILTER (severity = 2) AS severity_2,
        count(*) FILTER (severity = 3) AS severity_3,
        count(*) FILTER (severity = 4) AS severity_4
    FROM {{cleaned_lines}}
)
SELECT metric, value
FROM (SELECT *, raw_rows - curated_rows AS dropped_rows FROM counts)
UNPIVOT (value FOR metric IN (COLUMNS(*)))
