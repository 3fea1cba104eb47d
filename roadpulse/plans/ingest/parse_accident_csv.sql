SELECT
    line_id,
    fields[1] AS id, fields[2] AS source, fields[3] AS severity, fields[4] AS start_time,
    fields[5] AS end_time, fields[6] AS start_lat, fields[7] AS start_lng, fields[8] AS end_lat,
    fields[9] AS end_lng, fields[10] AS distance_mi, fields[11] AS description,
    fields[12] AS street, fields[13] AS city, fields[14] AS county, fields[15] AS state,
    fields[16] AS zipcode, fields[17] AS country, fields[18] AS timezone,
    fields[19] AS airport_code, fields[20] AS weather_timestamp, fields[21] AS temperature_f,
    fields[22] AS wind_chill_f, fields[23] AS humidity, fields[24] AS pressure_in,
    fields[25] AS visibility_mi, fields[26] AS wind_direction, fields[27] AS wind_speed_mph,
    fields[28] AS precipitation_in, fields[29] AS weather_condition, fields[30] AS amenity,
    fields[31] AS bump, fields[32] AS crossing, fields[33] AS give_way, fields[34] AS junction,
    fields[35] AS no_exit, fields[36] AS railway, fields[37] AS roundabout, fields[38] AS station,
    fields[39] AS stop, fields[40] AS traffic_calming, fields[41] AS traffic_signal,
    fields[42] AS turning_loop, fields[43] AS sunrise_sunset, fields[44] AS civil_twilight,
    fields[45] AS nautical_twilight, fields[46] AS astronomical_twilight
FROM {{split_lines}}
WHERE shape = 'well_formed'
