SELECT message_id, id AS event_id, event_time, arrived_at AS ingested_at
FROM {{live_events}}
WHERE arrived_at >= (SELECT max(arrived_at) FROM live_messages) - INTERVAL 24 HOURS
