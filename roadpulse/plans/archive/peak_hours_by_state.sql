SELECT *, rank() OVER (PARTITION BY state ORDER BY accidents DESC)::INT AS rank
FROM {{hourly_profile}}
QUALIFY rank <= 3
