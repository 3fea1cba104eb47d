SELECT
    message_id, state, event_time,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    max(event_time) OVER (
        ORDER BY time_bucket(INTERVAL 5 SECONDS, arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 SECONDS PRECEDING
    ) - INTERVAL 2 MINUTES AS watermark
FROM {{live_events}}
QUALIFY window_end <= watermark
