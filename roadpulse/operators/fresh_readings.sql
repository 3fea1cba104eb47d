-- For a relation named places (row_id, lat, lng, moment, max_age): the latest fresh weather call
-- of each row's cell, if that call succeeded.
WITH latest AS (
    SELECT places.row_id, calls.reading_id
    FROM places
    JOIN weather_readings AS calls
        ON round_even(places.lat * 4, 0) = round_even(calls.lat * 4, 0)
        AND round_even(places.lng * 4, 0) = round_even(calls.lng * 4, 0)
        AND calls.fetched_at <= places.moment
        AND calls.fetched_at > places.moment - places.max_age
    QUALIFY row_number() OVER (
        PARTITION BY places.row_id ORDER BY calls.fetched_at DESC, calls.reading_id DESC
    ) = 1
)
SELECT * FROM latest JOIN {{normalize_weather_readings}} USING (reading_id)
