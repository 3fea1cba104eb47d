WITH measured AS (
    SELECT measure, severity, if(isnan(value), NULL, value) AS value
    FROM accidents UNPIVOT INCLUDE NULLS (
        value FOR measure IN (
            temperature_f, humidity, pressure_in, visibility_mi, wind_speed_mph, precipitation_in
        )
    )
),
ranked AS (
    SELECT
        measure,
        rank() OVER by_value + count(*) OVER by_value AS doubled_value_rank,
        rank() OVER by_severity + count(*) OVER by_severity AS doubled_severity_rank
    FROM measured
    WHERE value IS NOT NULL
    WINDOW
        by_value AS (PARTITION BY measure ORDER BY value),
        by_severity AS (PARTITION BY measure ORDER BY severity)
)
SELECT
    measure,
    count(doubled_value_rank) AS n,
    nullif(corr(doubled_value_rank, doubled_severity_rank), 'NaN'::DOUBLE) AS rho
FROM (SELECT DISTINCT measure FROM measured)
LEFT JOIN ranked USING (measure)
GROUP BY measure
