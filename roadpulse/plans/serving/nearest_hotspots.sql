WITH pairs AS (
    SELECT request_id, cell_lat, cell_lng, {{great_circle_km}} AS distance_km, risk_index
    FROM risk_requests AS point
    JOIN {{grid_hotspots}} AS target ON target.lat BETWEEN point.lat - 0.5 AND point.lat + 0.5
    WHERE abs(point.lat) <= 90 AND abs(point.lng) <= 180 AND distance_km <= point.radius_km
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY distance_km, cell_lat, cell_lng
    )::INT AS rank,
    * EXCLUDE (request_id)
FROM pairs
QUALIFY rank <= 10
