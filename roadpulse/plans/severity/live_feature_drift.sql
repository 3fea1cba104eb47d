WITH sides AS (
    SELECT false AS is_live, * EXCLUDE (id, severity, weather_bucket) FROM {{accident_inputs}}
    UNION ALL BY NAME
    SELECT true AS is_live, * EXCLUDE (
        message_id, arrived_at, id, event_time, city, state, street, severity_actual,
        weather_condition, weather_bucket, weather_source
    )
    FROM {{live_events}}
),
numbers AS (
    SELECT is_live, feature, if(isnan(number), NULL, number) AS value
    FROM sides UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (is_live))))
)
SELECT
    feature,
    avg((value IS NULL)::INT) FILTER (NOT is_live) AS archive_missing,
    avg((value IS NULL)::INT) FILTER (is_live) AS live_missing,
    avg(value) FILTER (NOT is_live) AS archive_mean,
    avg(value) FILTER (is_live) AS live_mean,
    (live_mean - archive_mean) / nullif(stddev_pop(value) FILTER (NOT is_live), 0) AS shift
FROM numbers
GROUP BY feature
