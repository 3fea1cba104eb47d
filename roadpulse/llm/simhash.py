"""SimHash near-duplicate detection, using Golay-code LSH keys to generate candidates.

Documents with identical fingerprints are first collapsed into one node, so exact duplicates add no
comparisons. Nodes are bucketed by the LSH keys from ``golay`` and verified by Hamming distance. Hot
keys are split into tiles, and each tile emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lower, lpad, xxhash64

from roadpulse.llm import columns, golay
from roadpulse.llm.arrays import rebatch_by_key
from roadpulse.llm.components import EDGE_SCHEMA, UnionFind, with_component_minimum
from roadpulse.llm.groups import join_groups, find_duplicate_keys, assign_tiles
from roadpulse.llm.staging import materialise
from roadpulse.operators.ranking import first_per_key
from roadpulse.session import by_key

SHINGLE_WORDS = 3
MAX_DISTANCE = golay.MAX_DISTANCE
BLOCK_ROWS = 1024

_SEED = 42
_HASHES_PER_VOTE = 65_535


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the id, hex ``fingerprint``, ``component_id`` and ``kept`` flag of each input row.

    A fingerprint bit is set if it is set in over half the XXH64 hashes of the text's shingles,
    after ASCII lowercasing. Fingerprints within Hamming distance ``max_distance`` are connected,
    with no false negatives. The component id is the smallest id in the connected component, and
    that document is kept.

    Text shorter than a shingle is treated as one shingle. Text that is null or has no words gets
    fingerprint zero and is matched normally. Null ids sort last, so a component id is null only if
    all its ids are null. Rows that share an id are each evaluated on their own text.
    """
    components = _assign_components(
        documents, shingle_words, max_distance, id_column, text, block_rows
    )
    return components.select(
        col("document.id").alias(id_column),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("first.id").alias("component_id"),
        (col("document") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, even with duplicate rows."""
    components = _assign_components(
        documents, shingle_words, max_distance, id_column, text, BLOCK_ROWS
    )
    representatives = components.filter(col("document") == col("first")).select(
        "document"
    )
    key = columns.document_key(id_column, text).alias("document")
    keyed = documents.select(columns.pack_row(documents), key)
    deduplicated = first_per_key(keyed, ["document"], ["document"])
    return deduplicated.join(representatives.distinct(), "document").select("row.*")


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text: str,
    block_rows: int,
) -> DataFrame:
    """Map each ``document`` to its fingerprint (``node``) and component minimum (``first``)."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys cover 0 to {golay.MAX_DISTANCE} bits, got {max_distance}"
        )
    key = columns.document_key(id_column, text).alias("document")
    fingerprints = materialise(
        documents.select(key, fingerprint(text, shingle_words).alias("node"))
    )
    nodes = materialise(
        fingerprints.groupBy("node").agg(
            count("*").alias("copies"), F.min("document").alias("first")
        )
    )
    labelled = with_component_minimum(
        nodes, link(nodes, max_distance, block_rows), "first"
    )
    groups = materialise(labelled.withColumnRenamed("copies", "group_rows"))
    return join_groups(fingerprints, groups, ["node"], ["document"])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(columns.to_utf8_bytes(text))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
    )
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def link(
    nodes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build edges between the distinct fingerprints in ``node``.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    fingerprints = by_key(nodes.select("node"), "node")
    keyed = fingerprints.mapInArrow(_with_lsh_keys, "key long, node long")
    duplicate_keys = find_duplicate_keys(keyed, ["key"])
    tiled = assign_tiles(keyed, duplicate_keys, ["key"], "node", block_rows)
    return (
        by_key(
            tiled.select(xxhash64("key", "low", "high").alias("tile"), "node"), "tile"
        )
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance), EDGE_SCHEMA
        )
    )


def _with_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        rows, keys = golay.lsh_keys(nodes.view(np.uint64))
        yield pa.record_batch({"key": keys.view(np.int64), "node": nodes[rows]})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all row pairs within each tile by increasing lag, vectorised across tiles."""
    for batch in rebatch_by_key(batches, "tile"):
        tile_ids = batch["tile"].to_numpy()
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        forest = UnionFind(len(nodes))
        tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
        rows, lag = np.arange(len(tile_ids)), 1
        while len(rows := rows[rows + lag < tile_ends[rows]]):
            matches = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + lag])
                <= max_distance
            ]
            forest.unite(node_indices[matches], node_indices[matches + lag])
            lag += 1
        parents = nodes[forest.roots]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
