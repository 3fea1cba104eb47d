"""Column names and schemas of the input datasets."""

import re

ROAD_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
)

# Weather measures present in both the archive and live events.
WEATHER_MEASURES = (
    "temperature_f",
    "humidity",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)

# The header line of an accident CSV file: its 46 fields in file order.
CSV_HEADER = (
    "ID,Source,Severity,Start_Time,End_Time,Start_Lat,Start_Lng,End_Lat,End_Lng,Distance(mi),"
    "Description,Street,City,County,State,Zipcode,Country,Timezone,Airport_Code,"
    "Weather_Timestamp,Temperature(F),Wind_Chill(F),Humidity(%),Pressure(in),Visibility(mi),"
    "Wind_Direction,Wind_Speed(mph),Precipitation(in),Weather_Condition,Amenity,Bump,Crossing,"
    "Give_Way,Junction,No_Exit,Railway,Roundabout,Station,Stop,Traffic_Calming,Traffic_Signal,"
    "Turning_Loop,Sunrise_Sunset,Civil_Twilight,Nautical_Twilight,Astronomical_Twilight"
)
RAW_COLUMNS = tuple(
    re.sub(r"[^a-z]+", "_", field.lower()).strip("_") for field in CSV_HEADER.split(",")
)

_FLAG_FIELDS = ", ".join(f"{flag} int" for flag in ROAD_FLAGS)
_ACCIDENT_BASE_FIELDS = """
    id string, severity int, start_time timestamp_ntz, end_time timestamp_ntz,
    lat double, lng double, distance_mi double,
    street string, city string, county string, state string, timezone string,
    temperature_f double, humidity double, pressure_in double, visibility_mi double,
    wind_speed_mph double, precipitation_in double, weather_condition string
"""
ACCIDENTS_SCHEMA = f"{_ACCIDENT_BASE_FIELDS}, is_night int, {_FLAG_FIELDS}"
CURATED_SCHEMA = f"""
    {_ACCIDENT_BASE_FIELDS}, weather_bucket string, is_night int, {_FLAG_FIELDS},
    year int, month int, hour int, day_of_week int, date date, duration_min double
"""

LINES_SCHEMA = "line_id bigint, file_name string, read_at timestamp_ntz, line string"
MESSAGES_SCHEMA = (
    "message_id bigint, arrived_at timestamp_ntz, message_key string, payload string"
)

# Field types of a live message's JSON payload.
PAYLOAD_TYPES = {
    "id": "string",
    "event_time": "string",
    "local_time": "string",
    "lat": "double",
    "lng": "double",
    "city": "string",
    "state": "string",
    "street": "string",
    "severity_actual": "int",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
    "weather_condition": "string",
    "weather_bucket": "string",
    "weather_source": "string",
    "is_night": "int",
    **dict.fromkeys(ROAD_FLAGS, "int"),
}

TREE_NODES_SCHEMA = """
    node string, feature string, threshold double, left_buckets array<string>, fill_value double,
    votes_1 bigint, votes_2 bigint, votes_3 bigint, votes_4 bigint
"""
WEATHER_READINGS_SCHEMA = """
    reading_id bigint, fetched_at timestamp_ntz, lat double, lng double,
    reading struct<
        temperature_f double, humidity double, precipitation_in double, weather_code int,
        wind_speed_mph double, visibility_m double, is_day int
    >
"""
RISK_REQUESTS_SCHEMA = """
    request_id bigint, asked_at timestamp_ntz, lat double, lng double, state string,
    hour_of_day int, radius_km int
"""
POINT_TYPE = "struct<type string, coordinates array<double>>"
REPORTS_SCHEMA = f"""
    report_id bigint, severity int, vehicles_involved bigint, distance_mi double,
    repair_cost_usd decimal(12,2), is_night boolean, reported_at timestamp_ntz, location {POINT_TYPE},
    road struct<street string, city string, state string, features array<string>>,
    sensor struct<wind_chill_f double>, notes string
"""
REPORT_CHANGES_SCHEMA = """
    change_id bigint, report_id bigint, changed_at timestamp_ntz, change_type string,
    severity int, vehicles bigint, feature string
"""

# Schemas of the datasets in a data directory, each stored as <name>.parquet.
DATASET_SCHEMAS = {
    "accidents": ACCIDENTS_SCHEMA,
    "accident_lines": LINES_SCHEMA,
    "live_messages": MESSAGES_SCHEMA,
    "risk_tree": TREE_NODES_SCHEMA,
    "weather_readings": WEATHER_READINGS_SCHEMA,
    "risk_requests": RISK_REQUESTS_SCHEMA,
    "incident_reports": REPORTS_SCHEMA,
    "report_changes": REPORT_CHANGES_SCHEMA,
}
