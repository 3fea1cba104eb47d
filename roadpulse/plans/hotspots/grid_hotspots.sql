WITH placed AS (
    SELECT floor(lat * 16)::INT AS cell_lat, floor(lng * 16)::INT AS cell_lng, * FROM accidents
),
cells AS (
    SELECT
        cell_lat, cell_lng,
        row_number() OVER (ORDER BY sum(severity) DESC, cell_lat, cell_lng)::INT AS rank,
        count(*) AS accidents,
        avg(severity) AS avg_severity,
        avg((severity >= 3)::INT) AS severe_ratio,
        avg(lat) AS lat,
        avg(lng) AS lng,
        111 * greatest(stddev_samp(lat), stddev_samp(lng)) AS radius_km,
        100 * count(*) / max(count(*)) OVER () * avg(severity) / 4 AS risk_index
    FROM placed
    GROUP BY cell_lat, cell_lng
    HAVING count(*) >= 30
),
towns AS (
    SELECT cell_lat, cell_lng, city, state
    FROM placed
    GROUP BY cell_lat, cell_lng, city, state
    QUALIFY row_number() OVER (
        PARTITION BY cell_lat, cell_lng ORDER BY count(*) DESC, city NULLS FIRST, state
    ) = 1
),
streets AS (
    SELECT cell_lat, cell_lng, street AS top_street
    FROM placed
    GROUP BY cell_lat, cell_lng, street
    QUALIFY row_number() OVER (
        PARTITION BY cell_lat, cell_lng ORDER BY count(*) DESC, street NULLS FIRST
    ) = 1
)
SELECT * FROM cells JOIN towns USING (cell_lat, cell_lng) JOIN streets USING (cell_lat, cell_lng)
