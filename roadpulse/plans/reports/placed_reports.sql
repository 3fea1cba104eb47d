SELECT *, location.coordinates[2] AS lat, location.coordinates[1] AS lng
FROM incident_reports
WHERE len(location.coordinates) = 2 AND abs(lat) <= 90 AND abs(lng) <= 180
