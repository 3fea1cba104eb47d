SELECT
    severity,
    count(*) AS accidents,
    count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM accidents
GROUP BY severity
