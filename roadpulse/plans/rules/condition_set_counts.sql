-- Per state, every non-empty set of items with the baskets that hold it, and the severe ones.
WITH baskets AS (
    SELECT state, items, count(*) AS n, count(*) FILTER (severity >= 3) AS severe
    FROM {{condition_baskets}} JOIN accidents USING (id)
    GROUP BY ALL
),
choices AS (
    SELECT *, unnest(range(1, 1 << len(items))) AS choice FROM baskets
)
SELECT
    state,
    [item FOR item, place IN items IF (choice >> (place - 1)) & 1 = 1] AS chosen,
    sum(n)::BIGINT AS n,
    sum(severe)::BIGINT AS severe
FROM choices
GROUP BY state, chosen
