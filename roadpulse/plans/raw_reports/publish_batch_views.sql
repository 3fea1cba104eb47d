WITH unrounded AS (
    SELECT 'state_hour' AS view_name, printf('%s:%02d', state, hour) AS item, accidents
    FROM {{state_hour_counts}}
    UNION ALL BY NAME
    SELECT 'severity_' || group_by AS view_name, group_key AS item, * EXCLUDE (group_by, group_key)
    FROM {{severity_stats}}
    WHERE group_by <> 'city'
    UNION ALL BY NAME
    SELECT
        'top_streets' AS view_name, rank::VARCHAR AS item, * EXCLUDE (rank, street, city, state),
        string_split(concat_ws('|', street, city, state), '|') AS place
    FROM {{top_dangerous_streets}}
)
SELECT
    view_name, item, accidents,
    -- Back to whole sums first, so that an exact half is recognised and rounded up.
    floor(10000 * round(COLUMNS('avg_severity|severe_ratio') * accidents) / accidents + 0.5) / 10000
        AS '\0',
    severity_score,
    array_to_string(place[:-3], '|') AS street,
    place[-2] AS city,
    place[-1] AS state
FROM unrounded
