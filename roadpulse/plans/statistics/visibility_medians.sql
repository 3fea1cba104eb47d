SELECT
    severity,
    coalesce(bucket, 'All') AS weather_bucket,
    count(*) AS n,
    median(visibility_mi) AS median_visibility_mi
FROM (SELECT severity, {{condition_bucket}} AS bucket, visibility_mi FROM accidents)
WHERE NOT isnan(visibility_mi)
GROUP BY severity, ROLLUP (bucket)
