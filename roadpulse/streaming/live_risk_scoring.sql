SELECT
    message_id, id AS event_id, event_time, lat, lng, city, state, street,
    weather_bucket AS weather, weather_source, (is_night <> 0) IS TRUE AS is_night,
    severity_actual, predicted_severity, p_severe, risk_score
FROM {{scored_events}}
