"""Find near-duplicate embeddings by exact cosine similarity, with a tiled int8 prefilter.

A unit vector u is quantised to q = scale * codes, with error e = |u - q|. Since
u.v - q.r = (u - q).v + q.(v - r), Cauchy-Schwarz bounds the cosine similarity of two vectors by

    q.r + e_u + (1 + e_u) * e_v.

Only pairs whose bound reaches the threshold are recomputed in double precision, with no false
negatives. Identical vectors are first deduplicated into one node, and each label's nodes are
partitioned into size-bounded tiles. Each tile emits link counts and a spanning forest instead of
pairs. The cost is still quadratic in the number of distinct vectors per label, so use cluster ids
as labels on large tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm.components import EDGE_SCHEMA, UnionFind, with_component_minimum
from roadpulse.llm.groups import join_groups, find_duplicate_keys, assign_tiles
from roadpulse.llm.staging import materialise
from roadpulse.session import by_key

COSINE_THRESHOLD = 0.93
BLOCK_ROWS = 4096

_INT8_MAX = 127
# Exceeds the rounding error of the bound itself, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_CHUNK_ROWS = 256
_ELEMENTS_PER_CHECK = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Two rows are linked if their labels match and their cosine similarity is at least ``threshold``.
    The component id is the smallest id in the connected component; the row with that id is kept.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked
    to each other. The component id is null only if every id in the component is null.
    """
    vector = col(vector_column)
    is_valid = isnotnull(label_column) & _is_finite_nonzero(vector)
    digest = struct(
        *[xxhash64(lit(salt), label_column, vector).alias(salt) for salt in "ab"]
    )
    df = embeddings.select(
        col(id_column).alias("id"),
        col(label_column).alias("label"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )
    valid_df = df.filter(isnotnull("digest"))
    nodes = materialise(
        valid_df.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("component_id"),
            first("label").alias("label"),
            first("vector").alias("vector"),
        )
        .withColumns({"node": monotonically_increasing_id(), "length": size("vector")})
    )
    matches = materialise(_compare_in_tiles(nodes, threshold, block_rows))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    members = nodes.select("node", "digest", "copies", "component_id")
    groups = materialise(
        with_component_minimum(
            members, matches.select("node", "parent"), "component_id"
        )
        .join(degrees, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .select("digest", "n_links", "component_id", col("copies").alias("group_rows"))
    )
    invalid_df = df.filter(isnull("digest")).select("id", lit(0), "id")
    return (
        join_groups(valid_df.select("id", "digest"), groups, ["digest"], ["id"])
        .select(col("id").alias(id_column), "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _compare_in_tiles(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return the ``links`` count and spanning-forest ``parent`` per tile and linked ``node``."""
    group_keys = ["label", "length"]
    df = nodes.select(*group_keys, "node", "copies", "vector")
    groups = find_duplicate_keys(df, group_keys)
    tile_keys = [*group_keys, "low", "high"]
    return (
        by_key(assign_tiles(df, groups, group_keys, "node", block_rows), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _match_tile_vectors(tile, threshold),
            f"{EDGE_SCHEMA}, links long",
        )
    )


def _match_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, block, low, high = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
    )
    flat_values = tile["vector"].combine_chunks().flatten().to_numpy()
    vectors = QuantisedVectors.of(flat_values.reshape(len(tile), -1))
    union_find = UnionFind(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    sides = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for left, right in vectors.candidates(*sides, threshold):
        is_match = vectors.cosines(left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        union_find.unite(left, right)
    result = pa.table(
        {"node": nodes, "parent": nodes[union_find.roots], "links": degrees}
    )
    return result.filter(degrees > 0)


@dataclass(frozen=True)
class QuantisedVectors:
    """Full-precision vectors and their unit vectors quantised to int8 ``codes * scales``."""

    full: np.ndarray
    squares: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        # Scaling by a power of two is exact and avoids overflow or underflow in the squared norms.
        scaled = vectors.astype(np.float64)
        scaled = np.ldexp(
            scaled, -np.frexp(np.abs(scaled).max(axis=1, keepdims=True))[1]
        )
        squared_norms = np.vecdot(scaled, scaled)
        normalised = scaled / np.sqrt(squared_norms)[:, None]
        scales = (np.abs(normalised).max(axis=1) / _INT8_MAX).astype(np.float32)
        codes = np.rint(normalised / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            normalised - codes * scales[:, None].astype(np.float64), axis=1
        )
        return cls(scaled, squared_norms, codes, scales, errors.astype(np.float32))

    def upper_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a cosine similarity upper bound for every pair of ``left`` and ``right`` rows."""
        # NumPy matmul is only fast for floats. Pick a dtype that holds these integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
        bounds = self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        bounds *= self.scales[left, None]
        bounds *= self.scales[right]
        bounds += self.errors[left, None] + _ROUNDING_TOLERANCE
        bounds += (1 + self.errors[left].max()) * self.errors[right]
        return bounds

    def candidates(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unique pairs that may reach the threshold. The sides must be equal or disjoint."""
        is_self_join = np.array_equal(left, right)
        step = max(1, _ELEMENTS_PER_CHECK // self.codes.shape[1])
        for start in range(0, len(left), _CHUNK_ROWS):
            left_chunk = left[start : start + _CHUNK_ROWS]
            right_chunk = right[start if is_self_join else 0 :]
            is_candidate = self.upper_bounds(left_chunk, right_chunk) >= threshold
            rows, columns = np.nonzero(
                np.triu(is_candidate, 1) if is_self_join else is_candidate
            )
            for offset in range(0, len(rows), step):
                yield left_chunk[rows[offset : offset + step]], right_chunk[
                    columns[offset : offset + step]
                ]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.vecdot(self.full[left], self.full[right])
        return dot_products / np.sqrt(self.squares[left] * self.squares[right])
