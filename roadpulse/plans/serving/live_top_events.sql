SELECT
    row_number() OVER (ORDER BY risk_score DESC, arrived_at DESC, message_id DESC)::INT AS rank,
    message_id, city, state, street, weather_bucket AS weather,
    predicted_severity, severity_actual, risk_score
FROM {{recent_events}}
QUALIFY rank <= 10
