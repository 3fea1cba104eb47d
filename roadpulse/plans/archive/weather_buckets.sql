SELECT id, weather_condition, {{condition_bucket}} AS weather_bucket FROM accidents
