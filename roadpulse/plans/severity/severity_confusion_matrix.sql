SELECT
    severity,
    count(*) FILTER (predicted_severity = 1) AS predicted_1,
    count(*) FILTER (predicted_severity = 2) AS predicted_2,
    count(*) FILTER (predicted_severity = 3) AS predicted_3,
    count(*) FILTER (predicted_severity = 4) AS predicted_4
FROM accidents JOIN {{score_accidents}} USING (id)
GROUP BY severity
