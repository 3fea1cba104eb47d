SELECT
    (SELECT max(arrived_at) FROM live_messages) AS as_of,
    count(*) AS events,
    avg(risk_score) AS avg_risk,
    count(*) FILTER (risk_score >= 70) AS high_risk_events,
    count(DISTINCT state) AS active_states
FROM {{recent_events}}
