"""Relative risk of severe accidents by weather and road condition, against the overall rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, try_divide

from roadpulse.functions.severity import SEVERITIES, is_severe
from roadpulse.functions.times import utc_now
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.contingency import (
    chi_square,
    build_contingency_table,
    relative_risk,
)
from roadpulse.schemas import ROAD_FLAGS
from roadpulse.scratch import checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse


def weather_risk(accidents: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute relative risk per weather bucket. Each row counts as ``weight`` accidents (default 1)."""
    weight = lit(1) if weight is None else weight
    bucket_counts = (
        with_weather_bucket(accidents)
        .groupBy(col("weather_bucket").alias("bucket"))
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * is_severe().cast("int")).alias("severe"),
        )
    )
    return relative_risk(bucket_counts)


def publish_weather_risk(risks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert by bucket, so buckets missing from this run keep their previous values."""
    view = warehouse[layouts.WEATHER_RISK]
    view.upsert(risks.withColumn("updated_at", utc_now()))
    return view.read()


def road_risk(accidents: DataFrame) -> DataFrame:
    """Compute each road flag's relative risk and a chi-square test of flag against severe outcome."""
    # Build all twelve 2x2 contingency tables in one aggregation to avoid exploding the input rows.
    cell_exprs = [
        f"""named_struct('feature', '{flag}', 'flag', {value}, 'is_severe', {outcome},
        'n', count_if({flag} = {value} AND is_severe = {outcome}))"""
        for flag in ROAD_FLAGS
        for value in (0, 1)
        for outcome in (False, True)
    ]
    contingency_df = checkpoint(
        accidents.withColumn("is_severe", is_severe())
        .agg(expr(f"array({', '.join(cell_exprs)})").alias("cells"))
        .select(inline("cells"))
    )
    n = col("n")
    flag = col("flag")
    outcome = col("is_severe").cast("int")
    severe_ratio = try_divide(F.sum(n * flag * outcome), F.sum(n * flag))
    risks = contingency_df.groupBy("feature").agg(
        F.sum(n * flag).alias("n"),
        F.sum(n * flag * outcome).alias("severe"),
        severe_ratio.alias("severe_ratio"),
        try_divide(severe_ratio, try_divide(F.sum(n * outcome), F.sum(n))).alias(
            "relative_risk"
        ),
    )
    test_results = chi_square(
        contingency_df, "flag", "is_severe", by=["feature"]
    ).select("feature", col("statistic").alias("chi2"), "p_value")
    return risks.join(test_results, "feature", "left")


def weather_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severe ratio, confidence interval and relative risk of each weather bucket."""
    risks = weather_risk(read_dataset(spark, data_dir, "accidents"))
    return publish_weather_risk(risks, Warehouse.scratch(spark)).drop("updated_at")


def road_feature_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between road features (junctions, signals, etc.) and severe accidents."""
    return road_risk(read_dataset(spark, data_dir, "accidents"))


def weather_severity_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency table of weather bucket by severity, with row totals."""
    accidents = with_weather_bucket(read_dataset(spark, data_dir, "accidents"))
    table = build_contingency_table(
        accidents, ["weather_bucket"], "severity", SEVERITIES, "severity"
    )
    return table.withColumn("total", sum(map(col, table.columns[1:]), lit(0)))
