"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed CSV lines and payloads are intentional. Values are sampled
from short lists so that ties and boundary values occur often. Keys are skewed: about a third of
each table shares one key.
"""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from math import nan

from roadpulse.models.features import FEATURES
from roadpulse.schemas import CSV_HEADER, ROAD_FLAGS
from tests.builders import at, make_csv_line, payload, make_tree_node

STATES = ["FL", "FL", "FL", "fl", "TX", "01", "a/", "é%", " =", "'{"]
NAMES = [
    "Main St",
    "Main St",
    "Main St",
    None,
    "",
    "A|B",
    'The "Loop", N',
    "Über\tweg",
    "道路🚧",
]
CONDITIONS = [
    None,
    "",
    "\t ",
    "Fair",
    "FREEZING RAIN",
    "Rain, Thunder",
    "Police",
    "Ash",
    "Haze",
]
COORDINATES = [(25.77, -80.2)] * 3 + [
    (25.875, -80.125),
    (25.625, -80.375),
    (52.0, -180.0),
    (18.0, -66.0),
]
MEASURES = {
    "temperature_f": [None, 32.0, 32.1, -40.5, 75.0, 1e9],
    "humidity": [None, 50.0],
    "visibility_mi": [None, 0.0, 1.99, 2.0, 10.0, 10.0],
    "wind_speed_mph": [None, 0.0, 20.0, 20.1],
    "precipitation_in": [0.0, 0.0, 0.25],
}


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    readings = [_make_reading(rng, row_id) for row_id in range(150)]
    changes = [_make_report_change(rng, row_id) for row_id in range(-50, 550)]
    return {
        "accidents": [_make_accident(rng, row_id) for row_id in range(900)],
        "accident_lines": _shuffle_rows(
            rng, [_make_line(rng, row_id) for row_id in range(1200)]
        ),
        "live_messages": _shuffle_rows(
            rng, [_make_message(rng, row_id) for row_id in range(900)]
        ),
        "risk_tree": list(_make_subtree(rng, "T")),
        "weather_readings": _shuffle_rows(rng, readings + readings[::5]),
        "risk_requests": [_make_request(rng, row_id) for row_id in range(300)],
        "incident_reports": [_make_report(rng, row_id) for row_id in range(300)],
        "report_changes": _shuffle_rows(rng, changes + changes[::4]),
    }


def _shuffle_rows(rng, rows):
    return rng.sample(rows, len(rows))


def _pick_typical_or_edge_case(rng, typical, *edge_cases):
    return typical if rng.random() < 0.85 else rng.choice(edge_cases)


def _place(rng):
    lat, lng = rng.choice(COORDINATES)
    jitter = rng.choice([0, 0.002, 0.05])
    return {"lat": lat + jitter * rng.random(), "lng": lng + jitter * rng.random()}


def _random_timestamp(rng):
    """Return one of 100 minute boundaries, sometimes offset by one microsecond."""
    return at(60 * rng.randrange(100)) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _make_accident(rng, row_id):
    start = datetime(2023, 11, 20) + timedelta(hours=rng.randrange(24 * 130))
    # 2024-03-10 02:30 does not exist in US/Eastern because it falls in the DST gap.
    start = _pick_typical_or_edge_case(
        rng, start, datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 3, 10, 2, 30)
    )
    return {
        "id": f"A-{row_id}",
        "severity": rng.choice([1, 2, 2, 2, 3, 4]),
        "start_time": start,
        "end_time": _pick_typical_or_edge_case(
            rng, start + timedelta(hours=1), None, start - timedelta(seconds=1)
        ),
        **_place(rng),
        "street": rng.choice(NAMES),
        "city": rng.choice(NAMES),
        "state": rng.choice(STATES),
        "weather_condition": rng.choice(CONDITIONS),
        **{
            name: _pick_typical_or_edge_case(rng, rng.choice(values), nan)
            for name, values in MEASURES.items()
        },
        **{flag: rng.choice([None, 0, 0, 0, 1]) for flag in ("is_night", *ROAD_FLAGS)},
        **{"bump": None, "no_exit": 0, "station": 1},
    }


def _make_line(rng, line_id):
    location = _place(rng)
    edge_case_times = [
        *(
            "2023-02-30 10:00:00",
            "2024-03-10 02:30:00",
            "2023-01-01 24:00:00",
            "2023-01-01",
        ),
        *("2023-01-01 23:59:60", "2023-01-01T10:00:00", " 2023-01-01 10:00:00", ""),
    ]
    start = f"202{rng.randrange(3, 5)}-06-01 {rng.randrange(24):02}:42:00"
    line = make_csv_line(
        id=rng.choice(
            [
                "A-7",
                f"A-{rng.randrange(1500)}",
                _pick_typical_or_edge_case(rng, f"B-{line_id}", "", "a-7"),
            ]
        ),
        severity=_pick_typical_or_edge_case(
            rng, rng.choice("1234"), " 3 ", "+2", "3.0", "0", "5", "x", "", 2**40
        ),
        start_time=_pick_typical_or_edge_case(
            rng, start + rng.choice(["", ".123456789"]), *edge_case_times
        ),
        end_time=_pick_typical_or_edge_case(
            rng, "2024-06-01 12:00:30", *edge_case_times
        ),
        start_lat=_pick_typical_or_edge_case(
            rng, location["lat"], "17.9", "72", " 30.5 ", "72.1", "n/a", ""
        ),
        start_lng=_pick_typical_or_edge_case(
            rng, location["lng"], "-180.1", "-60", "-59.9", "", "500"
        ),
        description=_pick_typical_or_edge_case(
            rng, 'Said "stop", twice \\', "long, " * 4000, "#"
        ),
        street=_pick_typical_or_edge_case(
            rng, rng.choice(NAMES), " Main St ", "  ", '"Quoted'
        ),
        city=_pick_typical_or_edge_case(
            rng, rng.choice(["Portside", "A|B", None]), " Portside"
        ),
        state=_pick_typical_or_edge_case(
            rng, "FL", *STATES, " TX ", "F", "FLA", "", " "
        ),
        timezone=rng.choice(
            ["US/Eastern", "US/Pacific", "US/Arizona", "Nowhere/Town", ""]
        ),
        weather_condition=rng.choice(CONDITIONS),
        temperature_f=rng.choice(["", "n/a", "-3.5", " 70 "]),
        precipitation_in=rng.choice(["", "n/a", ".5"]),
        junction=rng.choice(["True", "False", "true", ""]),
        sunrise_sunset=rng.choice(["Night", "Day", "night", ""]),
    )
    malformed_lines = (
        "ID,",
        "",
        " ",
        line + ",",
        line + "," * 30_000,
        line[:-1],
        line[:110],
    )
    return {
        "line_id": line_id,
        "file_name": rng.choice(["a.csv", "A.csv", "b c.csv"]),
        "read_at": _random_timestamp(rng),
        "line": _pick_typical_or_edge_case(rng, line, CSV_HEADER, *malformed_lines),
    }


def _make_message(rng, message_id):
    arrived_at = _random_timestamp(rng)
    delay = _pick_typical_or_edge_case(
        rng, rng.choice([0, 60, 120, 180]), -15, 7200, 200_000
    )
    event_time = arrived_at - timedelta(seconds=delay)
    event_time_ist = event_time.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=5.5))
    )
    edge_case_times = (
        event_time_ist.isoformat(),
        f"{event_time.isoformat()}Z",
        "soon",
        None,
    )
    location = _place(rng)
    payload_json = payload(
        event_time,
        event_time=_pick_typical_or_edge_case(
            rng, f"{event_time.isoformat()}+00:00", *edge_case_times
        ),
        id=rng.choice(
            [
                "M-1",
                f"A-{rng.randrange(800, 1100)}",
                _pick_typical_or_edge_case(rng, None, "", "m-1"),
            ]
        ),
        local_time=_pick_typical_or_edge_case(
            rng, f"{arrived_at:%F %T}", "2024-03-10 02:30:00", "2025-13-01 00:00:00"
        ),
        lat=_pick_typical_or_edge_case(rng, location["lat"], None, "25.7", 26, 95.0),
        lng=_pick_typical_or_edge_case(
            rng, location["lng"], None, "west", 179.99, -400.0
        ),
        state=_pick_typical_or_edge_case(rng, rng.choice(STATES), None, "", "FLA"),
        street=rng.choice(NAMES),
        severity_actual=_pick_typical_or_edge_case(
            rng, rng.randint(1, 4), None, 0, 5, "3"
        ),
        extra={"nested": [1, {"lat": 0}]},
        weather_bucket=rng.choice(["Rain", "Snow", "it's \\ odd", None]),
        weather_source=rng.choice(["live", "historic", None]),
        **{
            name: _pick_typical_or_edge_case(rng, rng.choice(values), "n/a", "NaN")
            for name, values in MEASURES.items()
        },
        **{
            flag: rng.choice([None, 0, 1, 2])
            for flag in ("is_night", "junction", "stop")
        },
    )
    malformed_payloads = (
        None,
        "",
        "ping",
        "null",
        "7",
        "{}",
        f"[{payload_json}]",
        payload_json[:-1],
        payload_json + " and more",
    )
    return {
        "message_id": message_id,
        "arrived_at": _pick_typical_or_edge_case(
            rng, arrived_at, arrived_at, arrived_at - timedelta(hours=23)
        ),
        "payload": _pick_typical_or_edge_case(rng, payload_json, *malformed_payloads),
    }


def _make_subtree(rng, node_path):
    """Yield random tree nodes, omitting some children, thresholds and fill values.

    About one in five leaves scores 69.95.
    """
    votes = rng.choice(
        [(1, 1, 1, 1), (0, 5, 5, 0), (601, 0, 1399, 0), (0, 0, 0, 1), (9, 7, 1, 0)]
    )
    if len(node_path) > 6:
        yield make_tree_node(node_path, votes)
        return
    yield make_tree_node(
        node_path,
        votes,
        feature=rng.choice(
            [rng.choice(FEATURES), "weather_bucket", "junction", "visibility_mi"]
        ),
        threshold=_pick_typical_or_edge_case(
            rng, rng.choice([0.0, 0.5, 2.0]), None, 25.77
        ),
        fill_value=_pick_typical_or_edge_case(rng, rng.choice([0.0, 3.0]), None),
        left_buckets=_pick_typical_or_edge_case(
            rng, ["Snow", "it's \\ odd", "Unknown"], None, [], ["Rain", None]
        ),
    )
    for side in "LR":
        if len(node_path) < 3 or rng.random() < 0.9:
            yield from _make_subtree(rng, node_path + side)


def _make_reading(rng, reading_id):
    response = {
        "temperature_f": rng.choice([None, float(reading_id)]),
        "precipitation_in": rng.choice([None, 0.1]),
        "weather_code": rng.choice([None, -1, 4, rng.randrange(101), 61]),
        "visibility_m": rng.choice([None, 0.0, 1287.5, 24140.0]),
        "is_day": rng.choice([None, 0, 1]),
    }
    return {
        "reading_id": reading_id,
        "fetched_at": _random_timestamp(rng),
        **_pick_typical_or_edge_case(rng, _place(rng), {"lat": 95.0, "lng": -400.0}),
        "reading": _pick_typical_or_edge_case(rng, response, None, None, {}),
    }


def _make_request(rng, request_id):
    edge_case_coordinates = [
        (None, -80.2),
        (25.77, None),
        (-80.2, 25.77),
        (52.01, 179.99),
        (25.77, 279.8),
    ]
    return {
        "request_id": request_id,
        "asked_at": _random_timestamp(rng),
        **_pick_typical_or_edge_case(
            rng,
            _place(rng),
            *[{"lat": lat, "lng": lng} for lat, lng in edge_case_coordinates],
        ),
        "state": _pick_typical_or_edge_case(
            rng, rng.choice(STATES), None, "", " FL", "ZZ"
        ),
        "hour_of_day": rng.randrange(24),
        "radius_km": rng.choice([2, 10, 50]),
    }


def _make_report(rng, report_id):
    location = _place(rng)
    point = [location["lng"], location["lat"]]
    invalid_points = (None, point[:1], [*point, 0.0], [None, 25.77], [279.8, 25.77])
    coordinates = _pick_typical_or_edge_case(rng, point, *invalid_points)
    road = {
        "street": rng.choice(NAMES),
        "city": rng.choice(NAMES),
        "state": rng.choice(["TX", "tx", "FL", "", None]),
        "features": rng.choice(
            [None, [], [None], ["Junction"], ["stop", None, "junction"] * 2]
        ),
    }
    return {
        "report_id": report_id,
        "severity": rng.choice([None, 1, 2, 3]),
        "vehicles_involved": rng.choice([None, 1, 2**40]),
        "repair_cost_usd": rng.choice(
            [None, Decimal("0.01"), Decimal("9999999999.99")]
        ),
        "is_night": rng.choice([None, True, False]),
        "location": _pick_typical_or_edge_case(
            rng, {"type": "Point", "coordinates": coordinates}, None
        ),
        "road": _pick_typical_or_edge_case(rng, road, None),
        "sensor": rng.choice([None, {"wind_chill_f": None}, {"wind_chill_f": 3.0}]),
        "notes": rng.choice([None, "two\nlines"]),
    }


def _make_report_change(rng, change_id):
    change_types = ["set_severity", "add_vehicles", "push_feature", "upsert"] * 2
    return {
        "change_id": change_id,
        "report_id": rng.choice([5, rng.randrange(240, 340), rng.randrange(240, 340)]),
        "changed_at": at(40_000 * rng.randrange(6)),
        "change_type": rng.choice([*change_types, "replace", "delete", "rename"]),
        "severity": rng.choice([None, 1, 2, 3, 4]),
        "vehicles": rng.choice([None, -1, 3]),
        "feature": rng.choice([None, "stop", f"f{change_id}"]),
    }
