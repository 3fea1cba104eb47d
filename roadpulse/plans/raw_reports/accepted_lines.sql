-- The lines that the raw reports count, with their fields trimmed.
WITH trimmed AS (
    SELECT
        line_id,
        try_cast(regexp_extract(severity, '^ *([+-]?\d+) *$', 1) AS INT) AS severity,
        substr(trim(start_time, ' '), 12, 2) AS hour,
        coalesce(trim(COLUMNS('^(street|city|state)$'), ' '), ''),
        {{condition_bucket}} AS weather_bucket
    FROM {{parse_accident_csv}}
)
SELECT * FROM trimmed
WHERE severity BETWEEN 1 AND 4 AND hour ~ '[01]\d|2[0-3]' AND state <> ''
