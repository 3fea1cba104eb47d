SELECT state, hour::INT AS hour, count(*) AS accidents FROM {{accepted_lines}} GROUP BY ALL
