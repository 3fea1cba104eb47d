SELECT
    message_id, arrived_at AS ingested_at, lat, lng, city, state, street,
    weather_bucket AS weather, risk_score, map_rank
FROM {{scored_events}}
LEFT JOIN (SELECT message_id, rank AS map_rank FROM {{live_map_events}}) USING (message_id)
WHERE arrived_at >= (SELECT max(arrived_at) FROM live_messages) - INTERVAL 24 HOURS
