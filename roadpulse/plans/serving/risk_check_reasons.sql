WITH reasons AS (
    SELECT
        request_id, near.rank, distance_km, near.risk_index,
        city, top_street, accidents, avg_severity
    FROM {{nearest_hotspots}} AS near JOIN {{grid_hotspots}} USING (cell_lat, cell_lng)
),
weather AS (
    SELECT request_id, seen.temperature_f, visibility_mi, wind_speed_mph, is_night
    FROM {{request_weather}} JOIN {{normalize_weather_readings}} AS seen USING (reading_id)
)
SELECT
    request_id, coalesce(rank, 0) AS rank, reasons.* EXCLUDE (request_id, rank),
    score, level, weather_bucket, weather_rr, hour_factor, weather.* EXCLUDE (request_id)
FROM {{risk_check}} LEFT JOIN reasons USING (request_id) LEFT JOIN weather USING (request_id)
