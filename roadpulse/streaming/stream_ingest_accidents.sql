SELECT id, line_id, severity, start_time, lat, lng, city, state, year, weather_bucket
FROM {{cleaned_lines}}
