"""The deployed severity tree, stored as a node table and evaluated as a single SQL expression.

The root is named ``T``; child names append ``L`` or ``R`` to the parent's name. Null numeric
features are imputed with the node's fill value. A row goes left if its feature is at most the
node's threshold (or, for the weather bucket, is in ``left_buckets``), and right otherwise.
Traversal stops at the first node that has no split feature or lacks the selected child.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, lit

from roadpulse.functions.literals import (
    array_literal,
    double_literal_sql,
    string_literal_sql,
)
from roadpulse.functions.once import expand_struct
from roadpulse.functions.severity import SEVERE_THRESHOLD, SEVERITIES
from roadpulse.models.features import FEATURES

ROOT = "T"

_PREDICTION_SCHEMA = (
    "struct<leaf string, predicted_severity int, p_severe double, risk_score double>"
)


class DeployedTree:
    def __init__(self, nodes: Iterable[Mapping[str, Any]]):
        self._nodes = {node["node"]: node for node in nodes}
        if ROOT not in self._nodes:
            raise ValueError("the tree has no root")
        unknown_features = {node["feature"] for node in self._nodes.values()} - {
            *FEATURES,
            None,
        }
        if unknown_features:
            raise ValueError(
                f"the tree splits on unknown features: {sorted(unknown_features)}"
            )
        self._numbers = {name: index for index, name in enumerate(self._nodes)}
        self._sizes = Counter(
            name[: end + 1] for name in self._nodes for end in range(len(name))
        )

    @classmethod
    def load(cls, table: DataFrame) -> DeployedTree:
        """Collect the nodes once, so neither batch nor micro-batch scoring needs a join."""
        return cls(node.asDict() for node in table.collect())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``leaf``, ``predicted_severity``, ``p_severe`` and ``risk_score``."""
        predictions = array_literal(
            [_leaf_prediction(node) for node in self._nodes.values()],
            _PREDICTION_SCHEMA,
        )
        routed_df = df.withColumn(
            "_node", _exclude_from_whole_stage_codegen(expr(self._walk_from(ROOT)))
        )
        return routed_df.select("*", expand_struct(predictions[col("_node")])).drop(
            "_node"
        )

    def splits(self) -> dict[str, str]:
        """Return the split feature of each internal node."""
        return {
            name: node["feature"]
            for name, node in self._nodes.items()
            if node["feature"]
            and (f"{name}L" in self._nodes or f"{name}R" in self._nodes)
        }

    def turns_left(self) -> Column:
        """Return a boolean array, in ``splits`` order, of whether a row would branch left."""
        conditions = [
            f"({_left_split_sql(self._nodes[name])}) IS TRUE" for name in self.splits()
        ]
        return expr(f"array({', '.join(conditions)})").cast("array<boolean>")

    def p_severe(self) -> dict[str, float]:
        """Return the probability of a severe accident for rows that end at each node."""
        return {
            name: _leaf_prediction(node)["p_severe"]
            for name, node in self._nodes.items()
        }

    def _walk_from(self, name: str) -> str:
        """Build the SQL expression for the index of a row's terminal node.

        The larger subtree extends the current CASE and only the smaller one is nested, so even a
        deep, unbalanced tree produces a shallow expression.
        """
        branches, else_index = [], None
        while else_index is None:
            node = self._nodes[name]
            if node["feature"] is None:
                else_index = self._numbers[name]
                continue
            smaller, larger = sorted(
                (f"{name}L", f"{name}R"), key=self._sizes.__getitem__
            )
            condition = f"({_left_split_sql(node)}) IS {'' if smaller.endswith('L') else 'NOT '}TRUE"
            result = (
                self._walk_from(smaller)
                if smaller in self._nodes
                else self._numbers[name]
            )
            branches.append(f"WHEN {condition} THEN {result}")
            if larger in self._nodes:
                name = larger
            else:
                else_index = self._numbers[name]
        return (
            f"CASE {' '.join(branches)} ELSE {else_index} END"
            if branches
            else str(else_index)
        )


def _exclude_from_whole_stage_codegen(value: Column) -> Column:
    """Add zero via a higher-order function to keep the projection out of whole-stage codegen.

    Whole-stage codegen would put the tree and the rest of its stage in one method, too large for
    the JVM to compile. Without it, Spark splits the code into small methods, which is twice as fast.
    """
    return value + aggregate(array(), lit(0), lambda acc, _: acc)


def _left_split_sql(node: Mapping[str, Any]) -> str:
    if node["feature"] == "weather_bucket":
        buckets = [
            string_literal_sql(bucket)
            for bucket in node["left_buckets"] or ()
            if bucket is not None
        ]
        return f"weather_bucket IN ({', '.join(buckets) or 'NULL'})"
    imputed = f"coalesce({node['feature']}, {double_literal_sql(node['fill_value'])})"
    return f"{imputed} <= {double_literal_sql(node['threshold'])}"


def _leaf_prediction(node: Mapping[str, Any]) -> dict[str, Any]:
    votes = {severity: node[f"votes_{severity}"] for severity in SEVERITIES}
    total_votes = sum(votes.values())
    severe_votes = sum(
        count for severity, count in votes.items() if severity >= SEVERE_THRESHOLD
    )
    return {
        "leaf": node["node"],
        "predicted_severity": max(votes, key=votes.get),
        "p_severe": severe_votes / total_votes,
        # Round half up with integer arithmetic: 69.95 must become 70.0 and trigger an alert.
        "risk_score": (2000 * severe_votes + total_votes) // (2 * total_votes) / 10,
    }
