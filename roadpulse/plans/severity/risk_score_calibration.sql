-- The isotonic fit at a score is the largest, over all starts at or below it, of the smallest
-- severe share of a range of scores from that start to an end at or above it.
WITH per_leaf AS MATERIALIZED (
    SELECT leaf, risk_score, count(*) AS accidents, count(*) FILTER (severity >= 3) AS severe
    FROM {{score_accidents}} JOIN accidents USING (id)
    GROUP BY ALL
),
scores AS (
    SELECT DISTINCT risk_score AS score FROM per_leaf
),
spans AS (
    SELECT low.score AS first, high.score AS last, sum(severe) / sum(accidents) AS share
    FROM scores AS low, scores AS high, per_leaf
    WHERE risk_score BETWEEN low.score AND high.score
    GROUP BY ALL
),
lowest AS (
    SELECT score, first, min(share) AS share
    FROM scores JOIN spans ON score BETWEEN first AND last
    GROUP BY ALL
)
SELECT leaf, risk_score, accidents, severe, max(share) AS calibrated_p
FROM per_leaf JOIN lowest ON score = risk_score
GROUP BY ALL
