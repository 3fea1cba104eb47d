SELECT
    row_number() OVER (ORDER BY sum(events) DESC, state)::INT AS rank,
    state,
    sum(events)::BIGINT AS events,
    avg(avg_risk) AS avg_risk,
    weighted_avg(avg_risk, events) AS weighted_avg_risk
FROM {{live_risk_windows}}
WHERE state IS NOT NULL
    AND window_start >= (SELECT max(arrived_at) FROM live_messages) - INTERVAL 10 MINUTES
GROUP BY state
QUALIFY rank <= 15
