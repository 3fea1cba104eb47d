SELECT
    date_trunc('hour', event_time) AS hour_start,
    weather_source,
    count(*) AS events,
    count(*) FILTER (predicted_severity = severity_actual) AS correct,
    count(*) FILTER (severity_actual >= 3) AS severe,
    count(*) FILTER (risk_score >= 70) AS alerts,
    count(*) FILTER (severity_actual >= 3 AND risk_score >= 70) AS severe_alerts,
    avg((predicted_severity = severity_actual)::INT) AS accuracy
FROM {{scored_events}}
WHERE severity_actual BETWEEN 1 AND 4
GROUP BY ALL
