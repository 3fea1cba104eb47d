"""Join helpers for large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from roadpulse.session import target_parallelism

MAX_SALTS = 1024
MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 128
SALTS_PER_TASK = 4
MAX_PUSHDOWN_KEYS = 1000

_HASH_TABLE_BYTES_PER_ROW = 64
# Spark's broadcast threshold assumes compressed files, which expand by about this factor in memory.
_MEMORY_EXPANSION_FACTOR = 12


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the in-memory broadcast size limit in bytes; negative if broadcasting is disabled."""
    return _MEMORY_EXPANSION_FACTOR * spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame of primitive columns to check whether it fits the broadcast threshold."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    fixed_bytes = _HASH_TABLE_BYTES_PER_ROW + 8 * len(df.columns)
    (size_bytes,) = df.agg(
        F.sum(octet_length(concat_ws("", *string_cols)) + fixed_bytes)
    ).first()
    return (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows it; larger inputs are shuffled as usual.

    Spark can switch to a broadcast join at runtime, but only after shuffling the other side too.
    """
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a ``lookup`` with few rows per key, avoiding skew from hot keys.

    A small lookup is broadcast. Otherwise each key is salted with a hash of the ``salt_by`` column.
    Lookup rows are replicated only for the salts their key uses, so rare keys add no overhead.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(MAX_SALTS)))
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join two large DataFrames, salting each hot key in proportion to its row count.

    Only the ``MAX_HOT_KEYS`` most frequent keys are broadcast; any other key accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows. Counting takes a second scan of ``rows``, unless ``sizes``
    provides each key's count as ``group_rows``.
    """
    if sizes is None:
        sizes = rows.groupBy(*keys).agg(count("*").alias("group_rows"))
    max_salts = SALTS_PER_TASK * target_parallelism(rows.sparkSession)
    salts_per_key = least(ceil(col("group_rows") / ROWS_PER_SALT), lit(max_salts))
    hot_keys = broadcast(
        find_hot_keys(sizes, keys).select(*keys, salts_per_key.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    return (
        add_salt(rows, pmod(xxhash64(*salt_by), num_salts))
        .join(
            add_salt(lookup, explode(sequence(lit(0), num_salts - 1))),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys with enough ``group_rows`` to salt, largest first."""
    candidates = sizes.filter(col("group_rows") > ROWS_PER_SALT)
    return candidates.orderBy(desc("group_rows"), *keys).limit(MAX_HOT_KEYS)


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a cached batch whose keys are not in a much larger stored table.

    A plain anti-join can't broadcast the batch, so it would shuffle the stored table. With a
    semi-join first, the stored table is only scanned.
    """
    existing_keys = semi_join(
        stored.select(*keys), broadcast_if_small(batch.select(*keys)), keys
    )
    return anti_join(batch, existing_keys, keys)


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose ``key`` occurs in a cached batch.

    For a small batch, the keys are pushed down as a predicate, so scans of files sorted by the key
    skip non-matching pages.
    """
    keys = batch.select(key).distinct()
    key_values = [value for (value,) in keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return semi_join(stored, broadcast_if_small(keys), [key])
    in_batch = col(key).isin([value for value in key_values if value is not None])
    return stored.filter(in_batch | isnull(key) if None in key_values else in_batch)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using null-safe equality."""
    return null_safe_join(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``, using null-safe equality."""
    return null_safe_join(rows, other.select(*keys), keys, "left_anti")
