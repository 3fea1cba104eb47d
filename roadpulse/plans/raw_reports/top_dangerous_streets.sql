WITH streets AS (
    SELECT
        street, city, state,
        sum(severity)::BIGINT AS severity_score,
        count(*) AS accidents,
        avg(severity) AS avg_severity,
        avg((severity >= 3)::INT) AS severe_ratio
    FROM {{accepted_lines}}
    WHERE street <> ''
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY
            severity_score DESC, accidents DESC, severe_ratio DESC,
            concat_ws('|', street, city, state) DESC
    )::INT AS rank,
    *
FROM streets
WHERE accidents >= 20
QUALIFY rank <= 25
