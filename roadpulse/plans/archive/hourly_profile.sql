SELECT state, hour(start_time)::INT AS hour, count(*) AS accidents FROM accidents GROUP BY ALL
