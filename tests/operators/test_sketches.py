import random

from roadpulse.operators.sketches import heavy_hitters
from tests.builders import make_df

KEY_VALUE_SCHEMA = "key string, value int"


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    rows = (
        [(f"tail {n}", 1) for n in range(8000)]
        + [("heavy", 4)] * 300
        + [(None, 2)] * 400
    )
    random.Random(1).shuffle(rows)
    result = heavy_hitters(
        make_df(spark, KEY_VALUE_SCHEMA, rows), ["key"], "value", 0.05, 0.01, "n"
    )
    estimates = dict(result.collect())
    assert estimates.keys() == {"heavy", None}
    assert abs(estimates["heavy"] - 1200) <= 100 and abs(estimates[None] - 800) <= 100
