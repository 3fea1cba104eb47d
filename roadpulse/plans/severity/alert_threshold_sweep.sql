WITH scored AS (
    SELECT risk_score, severity >= 3 AS severe, count(*) AS n
    FROM accidents JOIN {{score_accidents}} USING (id)
    GROUP BY ALL
)
SELECT
    threshold,
    sum(n)::BIGINT AS alerts,
    sum(if(severe, n, 0))::BIGINT AS severe_alerts,
    alerts / (SELECT sum(n) FROM scored) AS alert_share,
    severe_alerts / alerts AS "precision",
    severe_alerts / (SELECT sum(n) FROM scored WHERE severe) AS recall
FROM (SELECT DISTINCT risk_score AS threshold FROM scored)
JOIN scored ON risk_score >= threshold
GROUP BY threshold
