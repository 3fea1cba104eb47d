SELECT * EXCLUDE (arrived_at)
FROM (SELECT message_id, status FROM {{decoded_messages}})
LEFT JOIN {{live_events}} USING (message_id)
