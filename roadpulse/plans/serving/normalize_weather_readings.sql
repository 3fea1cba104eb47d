SELECT DISTINCT
    reading_id,
    round_even(lat * 4, 0)::BIGINT AS cell_lat,
    round_even(lng * 4, 0)::BIGINT AS cell_lng,
    fetched_at,
    reading.temperature_f AS temperature_f,
    reading.humidity AS humidity,
    coalesce(reading.precipitation_in, 0) AS precipitation_in,
    reading.wind_speed_mph AS wind_speed_mph,
    round(reading.visibility_m / 1609.34, 2) AS visibility_mi,
    (reading.is_day IS NOT DISTINCT FROM 0)::INT AS is_night,
    {{code_bucket}} AS weather_bucket
FROM weather_readings
WHERE reading IS NOT NULL
