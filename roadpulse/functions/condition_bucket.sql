-- The bucket of the column weather_condition.
CASE
    WHEN regexp_full_match(coalesce(weather_condition, ''), '[\s\pZ]*') THEN 'Unknown'
    WHEN lower(weather_condition) ~ '(?s).*(thunder|t-storm|tornado|squall).*' THEN 'Thunderstorm'
    WHEN lower(weather_condition) ~ '(?s).*(snow|sleet|ice|freezing|hail|wintry).*' THEN 'Snow'
    WHEN lower(weather_condition) ~ '(?s).*(rain|drizzle|shower).*' THEN 'Rain'
    WHEN lower(weather_condition) ~ '(?s).*(fog|mist|haze|smoke|dust|sand).*' THEN 'Fog'
    WHEN lower(weather_condition) ~ '(?s).*(cloud|overcast).*' THEN 'Cloudy'
    WHEN lower(weather_condition) ~ '(?s).*(clear|fair).*' THEN 'Clear'
    ELSE 'Other'
END
