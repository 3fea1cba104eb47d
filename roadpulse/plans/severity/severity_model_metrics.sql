WITH scored AS (
    SELECT severity, predicted_severity FROM accidents JOIN {{score_accidents}} USING (id)
),
recalls AS (
    SELECT severity, count(*) AS n, avg((severity = predicted_severity)::INT) AS recall
    FROM scored
    GROUP BY severity
),
classes AS (
    SELECT *, (
        SELECT coalesce(avg((scored.severity = predicted_severity)::INT), 0)
        FROM scored
        WHERE predicted_severity = recalls.severity
    ) AS exactness
    FROM recalls
)
SELECT 'accuracy' AS metric, avg((severity = predicted_severity)::INT) AS value FROM scored
UNION ALL
SELECT 'weighted_precision', weighted_avg(exactness, n) FROM classes
UNION ALL
SELECT 'weighted_recall', weighted_avg(recall, n) FROM classes
UNION ALL
SELECT 'f1', weighted_avg(if(recall = 0, 0, 2 * exactness * recall / (exactness + recall)), n)
FROM classes
UNION ALL
SELECT 'recall_sev' || severity, recall FROM classes
