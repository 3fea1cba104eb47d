WITH delivered AS (
    SELECT * FROM {{cleaned_lines}} WHERE id IS NOT NULL
)
SELECT
    id, if(id IN (SELECT id FROM accidents), 'updated', 'inserted') AS origin,
    severity, start_time, end_time, lat, lng, city, state, year
FROM delivered
UNION ALL
SELECT id, 'kept', severity, start_time, end_time, lat, lng, city, state, year(start_time)::INT
FROM accidents ANTI JOIN delivered USING (id)
