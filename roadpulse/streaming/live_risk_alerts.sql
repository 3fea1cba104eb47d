SELECT
    message_id, state AS alert_key, id, event_time, city, state, street, lat, lng, weather_bucket,
    predicted_severity, risk_score
FROM {{scored_events}}
WHERE risk_score >= 70
