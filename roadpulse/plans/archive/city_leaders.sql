SELECT
    row_number() OVER (ORDER BY count(*) DESC, city NULLS FIRST, state)::INT AS rank,
    city, state,
    count(*) AS accidents,
    avg(severity) AS avg_severity
FROM accidents
GROUP BY city, state
QUALIFY rank <= 15
