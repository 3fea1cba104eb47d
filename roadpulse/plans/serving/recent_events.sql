SELECT * FROM {{scored_events}}
WHERE arrived_at >= (SELECT max(arrived_at) FROM live_messages) - INTERVAL 5 MINUTES
