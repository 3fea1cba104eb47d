-- The bucket of the weather code in the column reading.
CASE
    WHEN reading.weather_code IS NULL THEN 'Unknown'
    WHEN reading.weather_code IN (0, 1) THEN 'Clear'
    WHEN reading.weather_code IN (2, 3) THEN 'Cloudy'
    WHEN reading.weather_code IN (45, 48) THEN 'Fog'
    WHEN reading.weather_code IN (51, 52, 53, 54, 55, 61, 62, 63, 64, 65, 80, 81, 82) THEN 'Rain'
    WHEN reading.weather_code IN (56, 57, 66, 67, 71, 72, 73, 74, 75, 76, 77, 85, 86) THEN 'Snow'
    WHEN reading.weather_code BETWEEN 95 AND 99 THEN 'Thunderstorm'
    ELSE 'Other'
END
