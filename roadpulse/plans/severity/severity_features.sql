WITH inputs AS (
    SELECT
        id, severity, weather_bucket,
        CASE
            WHEN NOT isnan(COLUMNS(* EXCLUDE (id, severity, weather_bucket)))
                THEN COLUMNS(* EXCLUDE (id, severity, weather_bucket))::DOUBLE
        END
    FROM {{accident_inputs}}
),
buckets AS (
    SELECT
        weather_bucket,
        row_number() OVER (ORDER BY count(*) DESC, weather_bucket)::INT - 1 AS weather_index
    FROM inputs
    GROUP BY weather_bucket
),
filled AS (
    SELECT
        id, severity - 1 AS label, weather_bucket,
        coalesce(
            COLUMNS(* EXCLUDE (id, severity, weather_bucket)),
            quantile_disc(COLUMNS(* EXCLUDE (id, severity, weather_bucket)), 0.5) OVER (),
            0
        )
    FROM inputs
)
SELECT * EXCLUDE (weather_bucket) FROM filled JOIN buckets USING (weather_bucket)
