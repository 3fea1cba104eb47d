WITH candidates AS (
    SELECT
        array_to_string(chosen, ' AND ') || ' => severe' AS rule,
        sum(n) AS n,
        sum(severe) AS severe,
        (SELECT count(*) FROM accidents) AS baskets,
        (SELECT avg((severity >= 3)::INT) FROM accidents) AS severe_share
    FROM {{condition_set_counts}}
    WHERE NOT list_has_any(chosen, ['sev=High', 'sev=Low'])
    GROUP BY chosen
)
SELECT
    rule,
    row_number() OVER (ORDER BY severe / n DESC, rule)::INT AS rank,
    severe::BIGINT AS accidents,
    severe / baskets AS support,
    severe / n AS confidence,
    severe / n / severe_share AS lift
FROM candidates
WHERE 200 * severe >= baskets AND 5 * severe >= n
