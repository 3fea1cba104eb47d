"""Simulate a cache with a fixed time to live (TTL) to find the requests that miss.

Each miss depends on the previous one, so a key's misses must be computed sequentially. Scanning
all requests in order would put a hot key in a single task. But when time is split into TTL-sized
slots starting at a miss, each slot contains at most one miss, and for a hot key that miss is among
the slot's earliest requests. Each pass therefore scans only those. If they don't determine the
next miss, the scan stops and the next pass resumes that key from there. The result is exact.

A request that follows a gap of at least one TTL always misses. Each key's requests are first
sessionized at these gaps into bursts, which are processed in parallel. Most need only one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    bool_or,
    col,
    collect_list,
    dense_rank,
    explode,
    lag,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from roadpulse.functions.times import floor_to_multiple
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.ranking import top_per_group
from roadpulse.scratch import checkpoint


def find_cache_misses(
    requests: DataFrame,
    keys: Sequence[str],
    ttl: int,
    requests_per_slot: int = 1000,
    slots_per_pass: int = 256,
) -> DataFrame:
    """Return the ``keys`` and timestamp ``at`` of each miss, starting from an empty cache.

    ``requests`` must have one row per key and integer timestamp ``at``. A request misses if at
    least ``ttl`` has elapsed since the key's last miss. A task scans at most
    ``requests_per_slot * slots_per_pass`` requests per key.
    """
    burst_keys, misses = [*keys, "burst"], None
    pending = _with_burst(requests.select(*keys, "at"), keys, ttl)
    pending = pending.withColumn("origin", col("burst"))
    while True:
        pass_result = checkpoint(
            _resolve_misses_pass(
                pending, burst_keys, ttl, requests_per_slot, slots_per_pass
            )
        )
        new_misses = pass_result.select(*keys, explode("misses").alias("at"))
        misses = new_misses if misses is None else misses.unionByName(new_misses)
        unfinished = pass_result.filter("stopped")
        if unfinished.isEmpty():
            return misses
        expiries = unfinished.select(
            *burst_keys, (array_max("misses") + ttl).alias("origin")
        )
        remaining = lookup_join(pending.drop("origin"), expiries, burst_keys, "at")
        pending = checkpoint(remaining.filter(col("at") >= col("origin")))


def with_serving_miss(
    requests: DataFrame, misses: DataFrame, keys: Sequence[str], ttl: int
) -> DataFrame:
    """Add ``missed_at``, the timestamp of the miss that created each request's cache entry."""
    at, missed_at = col("at"), col("missed_at")
    slot = floor_to_multiple(at, ttl)
    cache_entries = misses.select(
        *keys, at.alias("missed_at"), explode(array(slot, slot + ttl)).alias("slot")
    )
    return (
        lookup_join(
            requests.withColumn("slot", slot), cache_entries, [*keys, "slot"], "at"
        )
        .filter((at >= missed_at) & (at < missed_at + ttl))
        .drop("slot")
    )


def _with_burst(requests: DataFrame, keys: Sequence[str], ttl: int) -> DataFrame:
    """Add each request's ``burst`` start time. A gap of one TTL can only occur between slots."""
    slotted = requests.withColumn("slot", floor_to_multiple(col("at"), ttl))
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    continues_burst = col("first") - lag("last").over(slot_window) < ttl
    slots = (
        slotted.groupBy(*keys, "slot")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("begins", when(~continues_burst.eqNullSafe(True), col("first")))
        .select(*keys, "slot", F.max("begins").over(slot_window).alias("burst"))
    )
    return lookup_join(slotted, checkpoint(slots), [*keys, "slot"], "at").drop("slot")


def _resolve_misses_pass(
    requests: DataFrame,
    keys: Sequence[str],
    ttl: int,
    requests_per_slot: int,
    slots_per_pass: int,
) -> DataFrame:
    """Run one pass, returning each key's resolved ``misses`` and whether it ``stopped`` early.

    Slots are aligned to the key's ``origin``.
    """
    at = col("at")
    slot_end = col("origin") + floor_to_multiple(at - col("origin"), ttl) + ttl
    slotted = requests.withColumn("slot_end", slot_end)
    slot_number = dense_rank().over(Window.partitionBy(*keys).orderBy("slot_end"))
    # Once a slot reaches its request limit, the rest of that slot is not visible to this pass.
    request = struct(
        at, when(col("rank") == requests_per_slot, col("slot_end")).alias("blind_until")
    )
    in_pass = col("slot_number") <= slots_per_pass
    return (
        top_per_group(slotted, [*keys, "slot_end"], ["at"], requests_per_slot)
        .withColumn("slot_number", slot_number)
        .filter(col("slot_number") <= slots_per_pass + 1)
        .groupBy(*keys)
        .agg(
            _accumulate_misses(
                sort_array(collect_list(when(in_pass, request))), ttl
            ).alias("c"),
            bool_or(~in_pass).alias("has_more"),
        )
        .select(*keys, "c.misses", (col("c.blind") | col("has_more")).alias("stopped"))
    )


def _accumulate_misses(sorted_requests: Column, ttl: int) -> Column:
    def process_request(acc: Column, request: Column) -> Column:
        expires_at = try_element_at(acc["misses"], lit(-1)) + ttl
        acc_with_miss = acc.withField(
            "misses", array_append(acc["misses"], request["at"])
        )
        return (
            when(acc["blind"], acc)
            .when(expires_at.isNull() | (request["at"] >= expires_at), acc_with_miss)
            .when(
                expires_at < request["blind_until"], acc.withField("blind", lit(True))
            )
            .otherwise(acc)
        )

    initial_state = struct(
        array().cast("array<bigint>").alias("misses"), lit(False).alias("blind")
    )
    return aggregate(sorted_requests, initial_state, process_request)
