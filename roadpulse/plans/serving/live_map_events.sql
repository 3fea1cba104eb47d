SELECT
    row_number() OVER (ORDER BY arrived_at DESC, message_id DESC)::INT AS rank,
    message_id, arrived_at AS ingested_at, lat, lng, city, state, street,
    weather_bucket AS weather, risk_score
FROM {{recent_events}}
QUALIFY rank <= 2000
