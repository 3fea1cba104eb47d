WITH buckets AS (
    SELECT
        {{condition_bucket}} AS bucket,
        count(*) AS n,
        count(*) FILTER (severity >= 3) AS severe,
        severe / n AS severe_ratio,
        1.959963985 * sqrt(severe_ratio * (1 - severe_ratio) / n) AS margin
    FROM accidents
    GROUP BY bucket
)
SELECT
    * EXCLUDE (margin),
    greatest(severe_ratio - margin, 0) AS ci_low,
    least(severe_ratio + margin, 1) AS ci_high,
    coalesce(severe_ratio / (SELECT nullif(avg((severity >= 3)::INT), 0) FROM accidents), 1)
        AS relative_risk
FROM buckets
