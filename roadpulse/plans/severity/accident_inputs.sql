-- The 24 model inputs of every accident, gaps not yet filled.
SELECT
    id, severity,
    hour(start_time) AS hour,
    dayofweek(start_time) + 1 AS day_of_week,
    month(start_time) AS month,
    is_night, lat, lng, temperature_f, humidity, visibility_mi, wind_speed_mph, precipitation_in,
    amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station, stop,
    traffic_calming, traffic_signal,
    {{condition_bucket}} AS weather_bucket
FROM accidents
