SELECT message_id, arrived_at, id, event_time, state, severity_actual
FROM {{live_events}}
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY id, event_time ORDER BY arrived_at, message_id) = 1
