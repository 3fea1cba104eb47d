SELECT
    state,
    date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS events,
    avg(risk_score) AS avg_risk,
    max(risk_score) AS max_risk,
    count(*) FILTER (risk_score >= 70) AS high_risk_events
FROM {{scored_events}}
WHERE arrived_at < window_end + INTERVAL 2 MINUTES
GROUP BY state, window_start
