"""Four hypothesis tests for the association of weather, night and visibility with severity.

A single scan computes joint counts over all four variables. Every test and view is derived from
those counts, so the tests cover the full archive without sampling.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from roadpulse.functions.numbers import is_present
from roadpulse.functions.severity import is_severe
from roadpulse.functions.times import utc_now
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.contingency import chi_square
from roadpulse.operators.order_statistics import (
    kruskal_wallis,
    medians,
    rank_sums,
    spearman,
)
from roadpulse.plans.statistics.risk_factors import publish_weather_risk, weather_risk
from roadpulse.scratch import checkpoint
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df, read_dataset
from roadpulse.sources.run_log import Run, logged_run
from roadpulse.sources.warehouse import Warehouse

SIGNIFICANCE_LEVEL = 0.05
MIN_GROUP_SIZE = 6

WEATHER_TEST = "chi2_independence"
NIGHT_TEST = "chi2_night_vs_severe"
CORRELATION_TEST = "spearman_visibility_severity"
GROUP_TEST = "kruskal_visibility_by_severity"
NULL_HYPOTHESES = {
    WEATHER_TEST: "Severity does not depend on the weather bucket.",
    NIGHT_TEST: "Accidents are severe equally often by night and by day.",
    CORRELATION_TEST: "Severity neither rises nor falls with visibility.",
    GROUP_TEST: "Visibility is distributed alike at every severity.",
}


def joint_counts(accidents: DataFrame) -> DataFrame:
    return (
        with_weather_bucket(accidents)
        .groupBy("weather_bucket", "is_night", "visibility_mi", "severity")
        .agg(count("*").alias("n"))
    )


def hypothesis_tests(counts: DataFrame) -> DataFrame:
    """Run the tests on the output of ``joint_counts`` and return one row per test.

    If a test's data has no variation, only its sample size ``n`` is reported.
    """
    results = _independence_tests(counts).unionByName(_rank_tests(counts), True)
    hypotheses = [{"test": test, "h0": h0} for test, h0 in NULL_HYPOTHESES.items()]
    return (
        create_literal_df(counts.sparkSession, hypotheses, "test string, h0 string")
        .join(broadcast(results), "test", "left")
        .fillna(0, ["n"])
        .withColumn("reject_h0", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def run_stats_tests(accidents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the test results, visibility medians, weather risks and overall metrics."""
    counts = checkpoint(joint_counts(accidents))
    with logged_run(warehouse, "stats_tests") as run:
        results, *_ = run_concurrently(
            warehouse.spark,
            partial(_publish_tests, counts, warehouse, run),
            partial(_publish_medians, counts, warehouse),
            partial(publish_weather_risk, weather_risk(counts, col("n")), warehouse),
            partial(_publish_overall, counts, warehouse),
        )
    return results


def stats_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four hypothesis tests of weather, night and visibility against severity."""
    results = run_stats_tests(
        read_dataset(spark, data_dir, "accidents"), Warehouse.scratch(spark)
    )
    return results.drop("h0", "run_id", "created_at")


def _independence_tests(counts: DataFrame) -> DataFrame:
    variables_by_test = {
        WEATHER_TEST: (col("weather_bucket"), col("severity")),
        NIGHT_TEST: (col("is_night").cast("string"), is_severe().cast("int")),
    }
    test_structs = [
        struct(
            lit(test).alias("test"), factor.alias("factor"), outcome.alias("outcome")
        )
        for test, (factor, outcome) in variables_by_test.items()
    ]
    contingency_counts = (
        counts.select("n", inline(array(*test_structs)))
        .filter(col("factor").isNotNull())
        .groupBy("test", "factor", "outcome")
        .agg(F.sum("n").alias("n"))
    )
    return chi_square(contingency_counts, "factor", "outcome", by=["test"])


def _visibility_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.filter(is_present(col("visibility_mi")))
        .groupBy("severity", col("visibility_mi").alias("value"))
        .agg(F.sum("n").alias("n"))
    )


def _rank_tests(counts: DataFrame) -> DataFrame:
    visibility_counts = _visibility_counts(counts)
    test = col("test")
    group_sizes = visibility_counts.groupBy("severity").sum("n").collect()
    meets_min_size = col("severity").isin(
        [level for level, size in group_sizes if size >= MIN_GROUP_SIZE]
    )
    # Kruskal-Wallis excludes small groups before ranking, so duplicate the rows and rank per test.
    exploded = visibility_counts.withColumn(
        "test", explode(lit([CORRELATION_TEST, GROUP_TEST]))
    )
    rank_sums_df = rank_sums(
        exploded.filter((test == CORRELATION_TEST) | meets_min_size),
        "severity",
        ["test"],
    )
    rank_sums_df = checkpoint(rank_sums_df)
    return spearman(
        rank_sums_df.filter(test == CORRELATION_TEST), "severity", ["test"]
    ).unionByName(kruskal_wallis(rank_sums_df.filter(test == GROUP_TEST), ["test"]))


def _publish_tests(counts: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    view = warehouse[layouts.STATS_TESTS]
    audit_cols = {"run_id": lit(run.id), "created_at": utc_now()}
    view.replace(hypothesis_tests(counts).withColumns(audit_cols))
    results_df = view.read()
    results = [row.asDict() for row in results_df.collect()]
    run.metrics(**{f"{result['test']}_p": result["p_value"] for result in results})
    run.artifact("stats_tests", results)
    return results_df


def _publish_medians(counts: DataFrame, warehouse: Warehouse) -> None:
    medians_df = medians(_visibility_counts(counts), ["severity"])
    warehouse[layouts.VISIBILITY_MEDIANS].replace(
        medians_df.withColumnRenamed("median", "median_visibility_mi")
    )


def _publish_overall(counts: DataFrame, warehouse: Warehouse) -> None:
    severe_count = F.sum(col("n") * is_severe().cast("int"))
    overall = counts.agg(
        coalesce(F.sum("n"), lit(0)).alias("accidents"),
        try_divide(severe_count, F.sum("n")).alias("severe_ratio"),
    )
    warehouse[layouts.OVERALL].upsert(
        overall.withColumns({"scope": lit("overall"), "updated_at": utc_now()})
    )
