SELECT
    road.state AS state,
    count(*) AS reports,
    avg(severity) AS avg_severity,
    coalesce(sum(repair_cost_usd), 0)::DECIMAL(22, 2) AS repair_cost_usd
FROM incident_reports
GROUP BY road.state
