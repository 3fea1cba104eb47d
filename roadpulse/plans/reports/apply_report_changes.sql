-- Replays each report's changes one at a time.
WITH RECURSIVE log AS (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM report_changes)
),
replay AS (
    SELECT
        report_id, 0::BIGINT AS step, stored.report_id IS NOT NULL AS alive,
        severity, vehicles_involved, repair_cost_usd, road.state AS state, road.features AS features
    FROM incident_reports AS stored FULL JOIN (SELECT DISTINCT report_id FROM log) USING (report_id)
    UNION ALL
    SELECT
        report_id, step,
        change_type = 'upsert' OR (alive AND change_type <> 'delete'),
        if(wipes OR change_type = 'set_severity', new_severity, severity),
        CASE
            WHEN wipes THEN NULL
            WHEN change_type = 'add_vehicles'
                THEN coalesce(vehicles_involved, 0) + coalesce(vehicles, 0)
            ELSE vehicles_involved
        END,
        if(wipes, NULL, repair_cost_usd),
        if(wipes, NULL, state),
        CASE
            WHEN wipes THEN NULL
            WHEN change_type = 'push_feature' AND feature IS NOT NULL
                THEN coalesce(features, []) || [feature]
            ELSE features
        END
    FROM (
        SELECT
            replay.* EXCLUDE (step), log.step, change_type, vehicles, feature,
            log.severity AS new_severity,
            change_type = 'replace' OR (change_type = 'upsert' AND NOT alive) AS wipes
        FROM replay JOIN log ON log.report_id = replay.report_id AND log.step = replay.step + 1
    )
)
SELECT * EXCLUDE (step, alive)
FROM replay
QUALIFY step = max(step) OVER (PARTITION BY report_id) AND alive
