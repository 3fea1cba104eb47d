-- The leaf and scores of every row_id in a relation named inputs, by walking down risk_tree.
WITH RECURSIVE walk AS (
    SELECT
        row_id, 'T' AS node, weather_bucket,
        MAP {
            'hour': hour, 'day_of_week': day_of_week, 'month': month, 'is_night': is_night,
            'lat': lat, 'lng': lng, 'temperature_f': temperature_f, 'humidity': humidity,
            'visibility_mi': visibility_mi, 'wind_speed_mph': wind_speed_mph,
            'precipitation_in': precipitation_in, 'amenity': amenity, 'bump': bump,
            'crossing': crossing, 'give_way': give_way, 'junction': junction, 'no_exit': no_exit,
            'railway': railway, 'roundabout': roundabout, 'station': station, 'stop': stop,
            'traffic_calming': traffic_calming, 'traffic_signal': traffic_signal
        } AS numbers
    FROM inputs
    UNION ALL
    SELECT
        row_id,
        node || CASE
            WHEN feature = 'weather_bucket'
                THEN if(list_contains(left_buckets, weather_bucket), 'L', 'R')
            ELSE if(coalesce(numbers[feature], fill_value) <= threshold, 'L', 'R')
        END,
        weather_bucket, numbers
    FROM walk JOIN risk_tree USING (node)
    WHERE feature IS NOT NULL
),
leaves AS (
    SELECT row_id, node, [votes_1, votes_2, votes_3, votes_4] AS votes, votes_3 + votes_4 AS severe
    FROM walk JOIN risk_tree USING (node)
    QUALIFY length(node) = max(length(node)) OVER (PARTITION BY row_id)
)
SELECT
    row_id,
    node AS leaf,
    list_position(votes, list_max(votes)) AS predicted_severity,
    severe / list_sum(votes) AS p_severe,
    floor(1000 * severe / list_sum(votes) + 0.5) / 10 AS risk_score
FROM leaves
