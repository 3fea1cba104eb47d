WITH hits AS (
    SELECT cell_lat, cell_lng, event_time, severity_actual, {{great_circle_km}} AS km
    FROM {{live_events}} AS point
    JOIN {{grid_hotspots}} AS target ON target.lat BETWEEN point.lat - 0.1 AND point.lat + 0.1
    WHERE abs(point.lat) <= 90 AND abs(point.lng) <= 180 AND km <= 10
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY km, cell_lat, cell_lng) = 1
)
SELECT
    cell_lat, cell_lng,
    date_trunc('hour', event_time) AS hour_start,
    count(*) AS events,
    count(*) FILTER (severity_actual >= 3) AS severe_events
FROM hits
GROUP BY ALL
