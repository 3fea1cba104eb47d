"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    struct,
    to_json,
)

# The error of Spark's frequent-items sketch is bounded by about 2.7 * total / capacity.
_TRACKED_PER_ERROR = 4


def heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    share: float,
    error: float,
    name: str,
) -> DataFrame:
    """Return keys whose estimated ``weight`` sum (``name``) is at least ``share`` of the total.

    Estimates are within ``error`` times the total weight. Each task builds one sketch, so per-key
    totals are never shuffled. The sketch is unweighted, so each row is repeated ``weight`` times;
    weights should be small positive integers.
    """
    items = df.select(
        explode(array_repeat(to_json(struct(*keys)), col(weight))).alias("item")
    )
    k = math.ceil(1 / (share - error))
    max_items_tracked = max(k, math.ceil(_TRACKED_PER_ERROR / error))
    return (
        items.agg(
            expr(f"approx_top_k(item, {k}, {max_items_tracked})").alias("leaders"),
            count("*").alias("total"),
        )
        .select("total", inline("leaders"))
        .filter(col("count") >= share * col("total"))
        .select(from_json("item", df.select(*keys).schema).alias("key"), "count")
        .select("key.*", col("count").alias(name))
    )
