SELECT
    id,
    list_sort([
        item FOR item IN [
            'weather=' || {{condition_bucket}},
            CASE is_night WHEN 1 THEN 'light=Night' WHEN 0 THEN 'light=Day' END,
            if(junction = 1, 'road=Junction', NULL),
            if(crossing = 1, 'road=Crossing', NULL),
            if(traffic_signal = 1, 'road=Signal', NULL),
            if(stop = 1, 'road=Stop', NULL),
            if(railway = 1, 'road=Railway', NULL),
            if(visibility_mi < 2, 'vis=Low', NULL),
            if(wind_speed_mph > 20 AND NOT isnan(wind_speed_mph), 'wind=High', NULL),
            if(temperature_f <= 32, 'temp=Freezing', NULL),
            if(hour(start_time) IN (7, 8, 9, 16, 17, 18, 19), 'time=RushHour', NULL),
            if(isodow(start_time) >= 6, 'day=Weekend', NULL),
            if(severity >= 3, 'sev=High', 'sev=Low')
        ] IF item IS NOT NULL
    ]) AS items
FROM accidents
