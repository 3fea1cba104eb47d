WITH measured AS (
    SELECT report_id, road.street AS street, {{great_circle_km}} AS km
    FROM (SELECT *, {'lat': 25.76::DOUBLE, 'lng': -80.19::DOUBLE} AS point FROM {{placed_reports}})
        AS target
)
SELECT report_id, street, round(km * 1000)::INT AS distance_m FROM measured WHERE km <= 5
