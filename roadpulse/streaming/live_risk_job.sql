WITH timed AS (
    SELECT
        state, risk_score,
        date_trunc('minute', event_time) AS window_start,
        arrived_at < window_start + INTERVAL 3 MINUTES AS in_time
    FROM {{scored_events}}
)
SELECT
    state,
    count(*) AS events,
    max(risk_score) AS max_risk,
    count(DISTINCT window_start) FILTER (in_time) AS windows,
    count(*) FILTER (in_time) AS windowed_events,
    count(*) FILTER (risk_score >= 70) AS alerts
FROM timed
GROUP BY state
