WITH both_layers AS (
    SELECT state, severity, false AS is_live FROM accidents
    UNION ALL
    SELECT state, severity_actual, true
    FROM {{live_events}} ANTI JOIN accidents USING (id)
    WHERE id IS NOT NULL AND length(state) = 2 AND severity_actual BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1
)
SELECT
    state,
    count(*) FILTER (NOT is_live) AS batch_accidents,
    count(*) FILTER (is_live) AS live_accidents,
    avg(severity) AS avg_severity,
    avg((severity >= 3)::INT) AS severe_ratio
FROM both_layers
GROUP BY state
