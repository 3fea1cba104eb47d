-- Every live message with its status and its typed payload fields.
WITH documents AS (
    SELECT message_id, arrived_at, try_cast(payload AS JSON) AS body FROM live_messages
),
objects AS (
    SELECT * REPLACE (if(json_type(body) = 'OBJECT', body, NULL) AS body) FROM documents
),
numbers AS (
    SELECT *, map_from_entries([
        (name, (body ->> name)::DOUBLE) FOR name IN list_distinct(json_keys(body))
        IF json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    ]) AS number
    FROM objects
),
typed AS (
    SELECT
        message_id, arrived_at, body,
        body ->> 'id' AS id,
        try_cast(body ->> 'event_time' AS TIMESTAMPTZ) AS instant,
        make_timestamp(epoch_us(instant)) AS event_time,
        try_strptime(body ->> 'local_time', '%Y-%m-%d %H:%M:%S') AS local_time,
        hour(local_time)::INT AS hour,
        dayofweek(local_time)::INT + 1 AS day_of_week,
        month(local_time)::INT AS month,
        number['lat'] AS lat,
        number['lng'] AS lng,
        body ->> 'city' AS city,
        body ->> 'state' AS state,
        body ->> 'street' AS street,
        number['severity_actual']::INT AS severity_actual,
        number['temperature_f'] AS temperature_f,
        number['humidity'] AS humidity,
        number['visibility_mi'] AS visibility_mi,
        number['wind_speed_mph'] AS wind_speed_mph,
        number['precipitation_in'] AS precipitation_in,
        body ->> 'weather_condition' AS weather_condition,
        body ->> 'weather_bucket' AS weather_bucket,
        body ->> 'weather_source' AS weather_source,
        number['is_night']::INT AS is_night,
        number['amenity']::INT AS amenity,
        number['bump']::INT AS bump,
        number['crossing']::INT AS crossing,
        number['give_way']::INT AS give_way,
        number['junction']::INT AS junction,
        number['no_exit']::INT AS no_exit,
        number['railway']::INT AS railway,
        number['roundabout']::INT AS roundabout,
        number['station']::INT AS station,
        number['stop']::INT AS stop,
        number['traffic_calming']::INT AS traffic_calming,
        number['traffic_signal']::INT AS traffic_signal
    FROM numbers
)
SELECT
    message_id,
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN lat IS NULL THEN 'no_lat'
        ELSE 'ok'
    END AS status,
    * EXCLUDE (message_id, body, instant, local_time)
FROM typed
