SELECT
    report_id, severity,
    if(road.state = 'TX', coalesce(vehicles_involved, 0) + 1, vehicles_involved)
        AS vehicles_involved,
    road.state AS state,
    road.features AS features
FROM incident_reports
WHERE severity >= 2 OR severity IS NULL
