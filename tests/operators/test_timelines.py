import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from roadpulse.operators.asof import asof_join
from roadpulse.operators.cache_misses import find_cache_misses, with_serving_miss
from roadpulse.operators.running import with_preceding_max, with_running_total
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(("max_age", "slot"), [(10, 4), (10, 10), (7, 60)])
def test_asof_join_selects_latest_fact_within_max_age(spark, max_age, slot):
    rng = random.Random(slot)
    keys = ["hot", "hot", "rare", None]
    facts = [(fact_id, rng.choice(keys), rng.randrange(300)) for fact_id in range(80)]
    rows = [
        (row_id, rng.choice([*keys, "none"]), rng.randrange(320))
        for row_id in range(400)
    ]
    expected = []
    for row_id, key, time in rows:
        candidates = [
            (t, n) for n, k, t in facts if key and k == key and 0 <= time - t < max_age
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))

    def make_timestamped_df(id_col, records):
        schema = f"{id_col} int, key string, {id_col}_time timestamp_ntz"
        return make_df(
            spark,
            schema,
            [(record_id, key, at(time)) for record_id, key, time in records],
        )

    join_inputs = make_timestamped_df("row", rows), make_timestamped_df(
        "call", facts + facts[:20]
    )
    joined = asof_join(
        *join_inputs,
        ["key"],
        "row_time",
        "call_time",
        "call",
        max_age,
        slot_seconds=slot,
    )
    assert collect_sorted_rows(joined, "row", "fact.call") == expected


@pytest.mark.parametrize(
    ("per_slot", "slots_per_pass"), [(512, 256), (2, 256), (512, 3)]
)
def test_cache_misses_match_sequential_simulation(spark, per_slot, slots_per_pass):
    rng, ttl = random.Random(5), 100
    request_counts = {"hot": 500, "busy": 60, "rare": 6, "single": 1}
    keys = [key for key, count in request_counts.items() for _ in range(count)]
    requests = sorted({(key, rng.randrange(-400, 400)) for key in keys})
    expected, last_miss = [], {}
    for key, time in requests:
        if key not in last_miss or time - last_miss[key] >= ttl:
            last_miss[key] = time
        expected.append((key, time, last_miss[key]))

    requests_df = make_df(spark, "key string, at bigint", requests)
    misses = find_cache_misses(requests_df, ["key"], ttl, per_slot, slots_per_pass)
    result = with_serving_miss(requests_df, misses, ["key"], ttl)
    assert collect_sorted_rows(result, "key", "at", "missed_at") == expected


def test_running_totals_carry_over_between_blocks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aab"), rng.randrange(40), rng.randrange(5)) for n in range(200)
    ]

    def sum_weights(group, low, high):
        return sum(
            weight
            for _, g, value, weight in rows
            if g == group and low <= value <= high
        )

    df = make_df(spark, "n int, g string, value int, weight bigint", rows)
    result = with_running_total(df, [col("value")], col("weight"), ["g"])
    assert collect_sorted_rows(result, "n", "running", "tied", "total") == [
        (
            n,
            sum_weights(g, 0, value),
            sum_weights(g, value, value),
            sum_weights(g, 0, 40),
        )
        for n, g, value, _ in rows
    ]


def test_preceding_max_carries_over_empty_blocks(spark):
    rng = random.Random(3)
    positions = sorted(rng.sample(range(-500, 500), 60))
    values = [position + rng.randrange(200) for position in positions]
    df = make_df(spark, "position bigint, value bigint", zip(positions, values))
    result = with_preceding_max(df, "position", "value", "seen", block_span=30)
    expected = [None, *accumulate(values, max)]
    assert collect_sorted_rows(result, "position", "seen") == list(
        zip(positions, expected)
    )
