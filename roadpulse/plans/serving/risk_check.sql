WITH nearby AS (
    SELECT
        request_id,
        count(*)::INT AS found,
        max(risk_index * exp(-distance_km / greatest(radius_km / 2, 1))) AS pull
    FROM {{nearest_hotspots}} JOIN risk_requests USING (request_id)
    GROUP BY request_id
),
hours AS (
    SELECT request_id, sum(if(hour = hour_of_day, accidents, 0)) / avg(accidents) AS busyness
    FROM risk_requests
    JOIN {{hourly_profile}} AS profile ON profile.state = upper(risk_requests.state)
    GROUP BY request_id
)
SELECT
    request_id,
    coalesce(found, 0) AS hotspots,
    coalesce(pull, 0) AS proximity,
    weather_bucket,
    coalesce(relative_risk, 1) AS weather_rr,
    coalesce(busyness, 1) AS hour_factor,
    least(100, greatest(5, proximity) * weather_rr * sqrt(greatest(hour_factor, 0.05))) AS score,
    CASE
        WHEN score < 25 THEN 'LOW' WHEN score < 50 THEN 'MODERATE' WHEN score < 75 THEN 'HIGH'
        ELSE 'SEVERE'
    END AS level
FROM {{request_weather}}
LEFT JOIN nearby USING (request_id)
LEFT JOIN hours USING (request_id)
LEFT JOIN {{weather_relative_risk}} ON bucket = weather_bucket
