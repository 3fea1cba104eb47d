from datetime import datetime

import pytest
from pyspark.sql.functions import col

from roadpulse.functions import parsing
from roadpulse.functions.times import (
    epoch_micros,
    floor_time,
    get_time_zone_ids,
    to_local,
)
from tests.builders import make_df

CASES = {
    parsing.to_integer: {
        " 3 ": 3,
        "-1": -1,
        "3.0": None,
        "x": None,
        "": None,
        "9" * 12: None,
    },
    parsing.to_number: {
        " -.5": -0.5,
        "7.": 7.0,
        "1e3": 1e3,
        "NaN": None,
        "1d": None,
        "n/a": None,
    },
    parsing.leading_wall_time: {
        "2021-06-01 17:42:00.999999999": datetime(2021, 6, 1, 17, 42),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(["2023-02-29 00:00:00", "2023-01-01", "2023-1-1 0:0:0", None]),
    },
    parsing.to_wall_time: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2024-02-29 23:59:59.5", "2024-02-29 24:00:00", "2024-02-29 23:59:59\n"]
        ),
    },
    parsing.iso_to_utc: {
        "2025-11-02T01:30:00.000001-04:00": datetime(2025, 11, 2, 5, 30, 0, 1),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(["2025-11-02", "2025-11-31T00:00:00Z", "now"]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES)
def test_malformed_input_parses_to_null(spark, configure, parse, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    texts_df = make_df(spark, "text string", zip(CASES[parse]))
    assert dict(texts_df.select("text", parse(col("text"))).collect()) == CASES[parse]


def test_to_local_handles_dst_and_falls_back_to_utc(spark):
    before = datetime(2025, 11, 2, 5, 30)
    after = datetime(2025, 11, 2, 6, 30)
    rows = [
        (before, "US/Eastern"),
        (after, "US/Eastern"),
        (after, "Atlantis"),
        (after, None),
    ]
    local_time = to_local(col("time"), col("zone"), get_time_zone_ids(spark))
    actual = (
        make_df(spark, "time timestamp_ntz, zone string", rows)
        .select(local_time)
        .collect()
    )
    assert [row[0] for row in actual] == [datetime(2025, 11, 2, 1, 30)] * 2 + [
        after
    ] * 2


def test_pre_epoch_timestamps_round_down(spark):
    times_df = make_df(
        spark, "time timestamp_ntz", [(datetime(1969, 12, 31, 23, 59, 59, 999_999),)]
    )
    actual = times_df.select(
        epoch_micros(col("time")), floor_time(col("time"), 60)
    ).first()
    assert tuple(actual) == (-1, datetime(1969, 12, 31, 23, 59))
