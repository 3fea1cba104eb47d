WITH pairs AS (
    SELECT request_id, report_id, round({{great_circle_km}} * 1000)::INT AS distance_m, severity
    FROM risk_requests AS point
    JOIN {{placed_reports}} AS target ON target.lat BETWEEN point.lat - 0.05 AND point.lat + 0.05
    WHERE abs(point.lat) <= 90 AND abs(point.lng) <= 180
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY distance_m, report_id)::INT AS rank,
    report_id, distance_m, severity
FROM pairs
WHERE distance_m <= 5000
QUALIFY rank <= 10
