"""Connected components over the edges found by near-duplicate detection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from roadpulse.llm.groups import join_groups, find_duplicate_keys
from roadpulse.llm.staging import materialise

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_IN_MEMORY = 1 << 20


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_column: str
) -> DataFrame:
    """Replace ``value_column`` with its connected component's minimum. ``node`` must be unique."""
    members = materialise(
        nodes.join(_connected_components(edges), "node", "left").withColumn(
            "parent", coalesce("parent", "node")
        )
    )
    minimums = find_duplicate_keys(
        members, ["parent"], F.min(value_column).alias("minimum")
    )
    return (
        join_groups(members, minimums, ["parent"], ["node"], "left")
        .withColumn(value_column, coalesce("minimum", value_column))
        .select(*nodes.columns)
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each points from a ``node`` to the smallest node in its component.

    Each iteration shortcuts every node's edge to its smallest neighbour (pointer jumping) and
    moves every other edge to the smallest neighbours of its endpoints (Liu and Tarjan, 2019). The
    edge count never grows, and the iteration count is roughly logarithmic in the longest path.
    """
    while True:
        edges = materialise(
            _orient_edges(edges)
            .distinct()
            .mapInArrow(_contract_partition_edges, EDGE_SCHEMA)
        )
        endpoints = edges.union(edges.select("parent", lit(None)))
        internal_nodes = find_duplicate_keys(
            endpoints, ["node"], F.min("parent").alias("up")
        )
        if internal_nodes.filter(isnotnull("up")).isEmpty():
            return edges
        grandparents = internal_nodes.withColumnsRenamed(
            {"node": "parent", "up": "above"}
        )
        edges = join_groups(edges, internal_nodes, ["node"], ["parent"], "left").drop(
            "group_rows"
        )
        edges = join_groups(edges, grandparents, ["parent"], ["node"], "left").select(
            _redirect_endpoint(col("up") < col("parent"), "up", "node"),
            _redirect_endpoint(isnotnull("above"), "above", "parent"),
        )


def _redirect_endpoint(condition: Column, target: str, endpoint: str) -> Column:
    return when(condition, col(target)).otherwise(col(endpoint)).alias(endpoint)


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the edges within a partition into star graphs to reduce the number of iterations."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _MAX_EDGES_IN_MEMORY:
            yield _local_components(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _local_components(pa.concat_batches(pending))


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.unite(*endpoints.reshape(2, -1))
    parents = nodes[union_find.roots]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)
