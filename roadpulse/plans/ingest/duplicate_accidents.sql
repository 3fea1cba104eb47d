SELECT
    id,
    min(id) OVER same AS first_id,
    count(*) OVER same AS copies,
    min(severity) OVER same < max(severity) OVER same AS severities_differ
FROM accidents
WINDOW same AS (PARTITION BY start_time, lat, lng)
QUALIFY id <> first_id
