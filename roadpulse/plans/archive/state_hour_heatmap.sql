WITH totals AS (
    SELECT *, sum(accidents) OVER (PARTITION BY state)::BIGINT AS state_total
    FROM {{hourly_profile}}
)
SELECT *, dense_rank() OVER (ORDER BY state_total DESC, state)::INT AS state_rank
FROM totals
QUALIFY state_rank <= 20
