"""Frequent itemsets and association rules for baskets over a small, known vocabulary.

Each basket is encoded as a bitmask. There are few distinct baskets regardless of the row count, so
one scan counts them and exact itemset counts are derived from the result. FP-Growth gives the same
answer but doesn't support weighted baskets, and would shuffle every row once per item.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, count, explode, expr, when

from roadpulse.functions.numbers import meets_min_fraction


class Vocabulary:
    """A set of items, each defined by a SQL predicate that tests whether a row contains it.

    Items are grouped into slots. Items in one slot are mutually exclusive, such as day and night.
    """

    def __init__(self, slots: Sequence[Mapping[str, str]]):
        self.slots = slots
        self.items = sorted(item for slot in slots for item in slot)
        if len(self.items) > 62:
            raise ValueError("a basket mask holds at most 62 items")

    def bits(self, *items: str) -> int:
        return sum(1 << self.items.index(item) for item in items)

    def encode(self) -> Column:
        """Return a bitmask of the items whose predicate is true."""
        bit_exprs = [
            f"IF({predicate}, {self.bits(item)}L, 0L)"
            for slot in self.slots
            for item, predicate in slot.items()
        ]
        return expr(" | ".join(bit_exprs))

    def decode(self, mask_col: str) -> Column:
        """Decode a bitmask column into an array of items, sorted by code point."""
        item_exprs = [
            f"IF({mask_col} & {self.bits(item)} != 0, '{item}', '')"
            for item in self.items
        ]
        return array_remove(expr(f"array({', '.join(item_exprs)})"), "")


def count_baskets(
    df: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``mask`` with its count ``n``, as input for the operators below."""
    return df.groupBy(*by, vocabulary.encode().alias("mask")).agg(count("*").alias("n"))


def _count_itemsets(
    baskets: DataFrame,
    vocabulary: Vocabulary,
    counter_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``counter_cols`` over the baskets containing each non-empty itemset, per group.

    Each counter's group total is added as ``all_<name>``. The number of itemsets per group is
    bounded by the vocabulary, regardless of the input size.
    """
    mask, itemsets = col("mask"), baskets
    for slot in vocabulary.slots:
        without_slot = mask.bitwiseAND(~vocabulary.bits(*slot))
        subsets = when(without_slot == mask, array(mask)).otherwise(
            array(mask, without_slot)
        )
        itemsets = itemsets.withColumn("mask", explode(subsets))
    # Every basket contains the empty itemset, so that row has the largest counts: the group totals.
    group_totals = {
        f"all_{name}": F.max(name).over(Window.partitionBy(*by))
        for name in counter_cols
    }
    return (
        itemsets.groupBy(*by, "mask")
        .agg(*[F.sum(name).alias(name) for name in counter_cols])
        .withColumns(group_totals)
        .filter(mask != 0)
    )


def frequent_sets(
    baskets: DataFrame, vocabulary: Vocabulary, min_support: float
) -> DataFrame:
    """Return the ``items``, count ``n`` and ``support`` of each itemset meeting ``min_support``."""
    return (
        _count_itemsets(baskets, vocabulary, ["n"])
        .filter(meets_min_fraction(col("n"), col("all_n"), min_support))
        .select(
            vocabulary.decode("mask").alias("items"),
            "n",
            (col("n") / col("all_n")).alias("support"),
        )
    )


def mine_association_rules(
    baskets: DataFrame,
    vocabulary: Vocabulary,
    target: str,
    min_support: float,
    min_confidence: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``antecedent => target`` rules per group, with ``hits``, support, confidence and lift.

    Items in the target's slot are excluded from antecedents.
    """
    target_slot = next(slot for slot in vocabulary.slots if target in slot)
    mask = col("mask")
    n = col("n")
    hits = col("hits")
    baskets_with_hits = baskets.withColumns(
        {
            "hits": when(mask.bitwiseAND(vocabulary.bits(target)) != 0, n).otherwise(0),
            "mask": mask.bitwiseAND(~vocabulary.bits(*target_slot)),
        }
    )
    return (
        _count_itemsets(baskets_with_hits, vocabulary, ["n", "hits"], by)
        .filter((hits > 0) & meets_min_fraction(hits, col("all_n"), min_support))
        .filter(meets_min_fraction(hits, n, min_confidence))
        .select(
            *by,
            vocabulary.decode("mask").alias("antecedent"),
            hits,
            (hits / col("all_n")).alias("support"),
            (hits / n).alias("confidence"),
            (hits / n / (col("all_hits") / col("all_n"))).alias("lift"),
        )
    )
