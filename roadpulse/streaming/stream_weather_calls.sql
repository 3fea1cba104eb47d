-- Follows each cell's chain of calls: the next is the first event after the last has expired.
WITH RECURSIVE arrivals AS (
    SELECT
        round_even(lat * 4, 0)::BIGINT AS cell_lat,
        round_even(lng * 4, 0)::BIGINT AS cell_lng,
        arrived_at,
        min(message_id) AS message_id,
        count(*) AS events
    FROM {{live_events}}
    WHERE lng IS NOT NULL
    GROUP BY ALL
),
calls AS (
    SELECT cell_lat, cell_lng, min(arrived_at) AS called_at FROM arrivals GROUP BY ALL
    UNION ALL
    SELECT cell_lat, cell_lng, min(arrived_at)
    FROM calls JOIN arrivals USING (cell_lat, cell_lng)
    WHERE arrived_at >= called_at + INTERVAL 900 SECONDS
    GROUP BY cell_lat, cell_lng
)
SELECT
    arg_min(message_id, arrived_at) AS message_id,
    cell_lat, cell_lng, called_at,
    sum(events)::BIGINT AS events_served
FROM calls JOIN arrivals USING (cell_lat, cell_lng)
WHERE arrived_at >= called_at AND arrived_at < called_at + INTERVAL 900 SECONDS
GROUP BY cell_lat, cell_lng, called_at
