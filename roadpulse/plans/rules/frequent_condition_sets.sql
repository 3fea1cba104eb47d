SELECT
    array_to_string(chosen, ' AND ') AS item_set,
    len(chosen)::INT AS size,
    sum(n)::BIGINT AS accidents,
    sum(n) / (SELECT count(*) FROM accidents) AS support
FROM {{condition_set_counts}}
GROUP BY chosen
HAVING 200 * sum(n) >= (SELECT count(*) FROM accidents)
