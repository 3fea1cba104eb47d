SELECT
    report_id, severity, road.city AS city,
    (severity >= 3 AND is_night) IS TRUE AS severe_night,
    list_contains(road.features, 'junction') IS TRUE AS at_junction,
    sensor IS NOT NULL AND sensor.wind_chill_f IS NULL AS no_wind_chill
FROM incident_reports
WHERE severe_night OR at_junction OR no_wind_chill
