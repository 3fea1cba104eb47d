SELECT year(start_time)::INT AS year, count(*) AS accidents
FROM accidents
WHERE state = 'FL'
GROUP BY ALL
