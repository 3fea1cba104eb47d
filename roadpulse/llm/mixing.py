"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit within its target. To fill the remainder,
each document is assigned an exponentially distributed key divided by its quality weight. Documents
are then selected in key order until their cumulative size reaches the remainder. This is weighted
sampling without replacement (Efraimidis and Spirakis, 2006).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_replace,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from roadpulse.llm import columns
from roadpulse.llm.staging import materialise
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.running import with_running_total

OUTPUT_COLUMNS = ("source_size", "target", "copies", "taken")
MIN_QUALITY = 1e-3

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Null-safe composite join key: two non-null columns that identify a source, including the null source.
_SOURCE_KEYS = ["unnamed", "name"]
_HASH_BUCKETS = 2**52


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. Unlisted and null sources get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    names = lit(list(weights)).cast("array<string>")
    values = lit([float(weight) for weight in weights.values()]).cast("array<double>")
    configured_weight = try_element_at(map_from_arrays(names, values), col("source"))
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(configured_weight, lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = with_running_total(sources_df, [asc_nulls_last("source")], lit(1))
        weight_index = ((col("running") - 1) % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return numbered_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def with_size_and_quality(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``size`` (word count) and ``quality`` (fraction of characters that are letters or whitespace)."""
    text = columns.null_to_empty(text_column)
    prose_length = length(regexp_replace(text, r"[^\p{L}\p{M}\s]+", ""))
    word_count = size(columns.words(text_column)).cast("long")
    return documents.withColumns(
        {"size": word_count, "quality": try_divide(prose_length, length(text))}
    )


def mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Compute how many ``copies`` of each row to sample from its ``source``, ``size`` and ``quality``.

    The budget, ``budget_share`` times the corpus size, is allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed
    to the other sources. ``taken`` is ``copies * size``. Documents are never split, so a source can
    miss its target by up to half a document. Sampling keys hash the id and seed, so results are
    deterministic regardless of partitioning.

    All input rows are preserved. Null is treated as its own source. A null size counts as 0, and a
    source of size 0 contributes nothing. A quality that is null, NaN or below ``MIN_QUALITY`` counts
    as ``MIN_QUALITY``. Rows with equal keys (duplicate or null ids) are ordered by content hash and
    sampled individually. The input is materialised once and is not shuffled as long as the sources
    table is small enough to broadcast.
    """
    source = col("source").cast("string")
    packed_row = columns.pack_row(documents, *OUTPUT_COLUMNS)
    staged_df = materialise(
        documents.select(
            packed_row,
            source.isNull().alias("unnamed"),
            columns.null_to_empty(source).alias("name"),
            coalesce("size", lit(0)).cast("long").alias("size"),
            _sampling_key(id_column, seed).alias("key"),
            xxhash64(packed_row.cast("string")).alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    sizes_df = staged_df.groupBy(*_SOURCE_KEYS).agg(F.sum("size").alias("source_size"))
    sources_df = materialise(
        sizes_df.withColumn("source", when(~col("unnamed"), col("name")))
    )
    targets_df = with_targets(
        materialise(weight_fn(sources_df)), budget_share, max_epochs
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan_df = targets_df.select(
        *_SOURCE_KEYS, "source_size", "target", full_epochs.alias("epochs")
    )

    sort_keys = ["key", "content", "serial"]
    cumulative_df = with_running_total(
        staged_df.drop("row"), list(map(col, sort_keys)), col("size"), _SOURCE_KEYS
    )
    remainder = col("target") - col("epochs") * col("source_size")
    cutoffs_df = (
        lookup_join(cumulative_df, plan_df, _SOURCE_KEYS, "serial")
        .filter(col("running") - col("size") / 2 < remainder)
        .groupBy(*_SOURCE_KEYS)
        .agg(F.max(struct(*sort_keys)).alias("last_drawn"))
    )
    plan_df = materialise(plan_df.join(cutoffs_df, _SOURCE_KEYS, "left"))
    copies = col("epochs") + when(struct(*sort_keys) <= col("last_drawn"), 1).otherwise(
        0
    )
    return (
        lookup_join(staged_df, plan_df, _SOURCE_KEYS, "serial")
        .withColumns({"copies": copies, "taken": copies * col("size")})
        .select("row.*", *OUTPUT_COLUMNS)
    )


def _sampling_key(id_column: str, seed: int) -> Column:
    hash_bucket = pmod(xxhash64(lit(f"mix:{seed}"), id_column), lit(_HASH_BUCKETS))
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log((hash_bucket + 0.5) / _HASH_BUCKETS) / quality


def with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, computed from its ``source_size`` and ``weight``.

    Uses water-filling: the allocation per unit of weight increases until no additional source
    reaches its cap. If every source is capped, the total stays below the budget.
    """
    cap = float(max_epochs) * col("source_size")
    weight = col("weight")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = size_per_weight * weight >= cap
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(cap, size_per_weight * weight))
        size_per_weight = (budget_share * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def explode_epochs(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix`` into one row per copy, with a zero-based ``epoch`` column."""
    return mixed_df.withColumn("epoch", explode(columns.index_range(col("copies"))))
