WITH states AS (
    SELECT state, count(*) AS baskets, avg((severity >= 3)::INT) AS severe_share
    FROM accidents
    GROUP BY state
),
candidates AS (
    SELECT *, array_to_string(chosen, ' AND ') || ' => severe' AS rule
    FROM {{condition_set_counts}} JOIN states USING (state)
    WHERE NOT list_has_any(chosen, ['sev=High', 'sev=Low'])
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY severe / n DESC, rule)::INT AS rank,
    rule,
    severe AS accidents,
    severe / baskets AS support,
    severe / n AS confidence,
    severe / n / severe_share AS lift
FROM candidates
WHERE 200 * severe >= baskets AND 5 * severe >= n AND severe >= 10
QUALIFY rank <= 10
