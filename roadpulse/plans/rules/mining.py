"""Encode accidents as baskets of conditions and mine association rules for severe outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    concat,
    desc,
    lit,
    row_number,
    size,
)

from roadpulse.functions.sampling import is_sampled
from roadpulse.functions.severity import SEVERE_THRESHOLD
from roadpulse.functions.times import WEEKEND_DAYS, utc_now
from roadpulse.functions.weather import BUCKETS
from roadpulse.models.features import with_features
from roadpulse.operators.itemsets import (
    Vocabulary,
    count_baskets,
    frequent_sets,
    mine_association_rules,
)
from roadpulse.operators.ranking import top_per_group
from roadpulse.scratch import checkpoint
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.run_log import logged_run
from roadpulse.sources.warehouse import Warehouse

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.2
PUBLISHED_RULES = 50
LOGGED_RULES = 20
SEVERE = "sev=High"

# Maps each basket item to its SQL predicate. Items in the same dict are mutually exclusive.
CONDITIONS = Vocabulary(
    [
        {f"weather={bucket}": f"weather_bucket = '{bucket}'" for bucket in BUCKETS},
        {"light=Night": "is_night = 1", "light=Day": "is_night = 0"},
        {"road=Junction": "junction = 1"},
        {"road=Crossing": "crossing = 1"},
        {"road=Signal": "traffic_signal = 1"},
        {"road=Stop": "stop = 1"},
        {"road=Railway": "railway = 1"},
        {"vis=Low": "visibility_mi < 2"},
        {"wind=High": "wind_speed_mph > 20 AND NOT isnan(wind_speed_mph)"},
        {"temp=Freezing": "temperature_f <= 32"},
        {"time=RushHour": "hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19"},
        {"day=Weekend": f"day_of_week IN {WEEKEND_DAYS}"},
        {
            SEVERE: f"severity >= {SEVERE_THRESHOLD}",
            "sev=Low": f"severity < {SEVERE_THRESHOLD}",
        },
    ]
)


def count_condition_baskets(accidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return count_baskets(with_features(accidents), CONDITIONS, by)


def mine_rules(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine rules for a severe outcome, each with its text and support count (``accidents``)."""
    rules = mine_association_rules(
        baskets, CONDITIONS, SEVERE, min_support, min_confidence, by
    )
    rule_text = concat(_format_itemset("antecedent"), lit(" => severe"))
    return rules.withColumnRenamed("hits", "accidents").withColumns(
        {"rule": rule_text, "consequent": lit([SEVERE])}
    )


def run_severe_rules(
    accidents: DataFrame,
    warehouse: Warehouse,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    share: float = 1.0,
    seed: int = 5,
) -> DataFrame:
    """Store all rules, publish the top ones, and log the run. ``share`` is the sample fraction."""
    if share < 1:
        accidents = accidents.filter(is_sampled("id", share, seed, "sample"))
    baskets = checkpoint(count_condition_baskets(accidents))
    rules_table = warehouse[layouts.RULES]
    # The vocabulary allows fewer than 28,000 rules, so a single-partition window is safe.
    rank = row_number().over(Window.orderBy(*_rule_sort_order()))
    ranked = mine_rules(baskets, min_support, min_confidence).withColumn("rank", rank)
    with logged_run(warehouse, "severe_rules") as run:
        run.params(min_support=min_support, min_confidence=min_confidence, share=share)
        _, itemset_count, (basket_count,) = run_concurrently(
            warehouse.spark,
            lambda: rules_table.replace(ranked),
            frequent_sets(baskets, CONDITIONS, min_support).count,
            baskets.agg(coalesce(F.sum("n"), lit(0))).first,
        )
        rules = rules_table.read()
        audit_cols = {"run_id": lit(run.id), "created_at": utc_now()}
        published = rules.filter(col("rank") <= PUBLISHED_RULES).withColumns(audit_cols)
        _, rule_count, top_rules = run_concurrently(
            warehouse.spark,
            lambda: warehouse[layouts.TOP_RULES].replace(published),
            rules.count,
            rules.orderBy("rank").limit(LOGGED_RULES).collect,
        )
        best_lift = top_rules[0]["lift"] if top_rules else 0
        run.metrics(
            baskets=basket_count,
            frequent_sets=itemset_count,
            rules=rule_count,
            best_lift=best_lift,
        )
        run.artifact("top_rules", [rule.asDict() for rule in top_rules])
    return rules


def condition_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of matching conditions for each accident."""
    accidents = with_features(read_dataset(spark, data_dir, "accidents"))
    masks = accidents.select("id", CONDITIONS.encode().alias("mask"))
    return masks.select("id", CONDITIONS.decode("mask").alias("items"))


def frequent_condition_sets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all condition itemsets with a support of at least ``min_support``."""
    baskets = count_condition_baskets(read_dataset(spark, data_dir, "accidents"))
    return frequent_sets(baskets, CONDITIONS, min_support).select(
        _format_itemset("items").alias("item_set"),
        size("items").alias("size"),
        col("n").alias("accidents"),
        "support",
    )


def severe_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules for severe accidents, ranked by lift."""
    rules = run_severe_rules(
        read_dataset(spark, data_dir, "accidents"), Warehouse.scratch(spark)
    )
    return rules.drop("antecedent", "consequent")


def severe_rules_by_state(
    spark: SparkSession,
    data_dir: str,
    rules_per_state: int = 10,
    min_accidents: int = 10,
) -> DataFrame:
    """Return the top rules for each state. ``min_accidents`` filters out spurious rules."""
    baskets = count_condition_baskets(
        read_dataset(spark, data_dir, "accidents"), ["state"]
    )
    rules = mine_rules(baskets, by=["state"]).filter(col("accidents") >= min_accidents)
    return top_per_group(rules, ["state"], _rule_sort_order(), rules_per_state).select(
        "state", "rank", "rule", "accidents", "support", "confidence", "lift"
    )


def _format_itemset(items_col: str) -> Column:
    return array_join(items_col, " AND ")


def _rule_sort_order() -> list[Column]:
    """Return the sort keys for rules: descending confidence, then rule text.

    Lift is confidence divided by a constant, so confidence gives the same order with one less
    rounding step that could affect ties.
    """
    return [desc("confidence"), asc("rule")]
