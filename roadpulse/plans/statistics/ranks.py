"""Medians and rank correlations of the weather measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
)

from roadpulse.functions.numbers import is_present
from roadpulse.functions.sampling import is_sampled
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.order_statistics import (
    medians,
    rank_sums,
    spearman,
    value_counts,
)
from roadpulse.schemas import WEATHER_MEASURES
from roadpulse.sources.datasets import create_literal_df, read_dataset

MEASURES = (*WEATHER_MEASURES, "pressure_in")


def severity_correlations(accidents: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Compute Spearman's ``rho`` of each measure with severity over its ``n`` non-missing rows."""
    counts = value_counts(accidents, measures, by=["severity"])
    correlations = spearman(
        rank_sums(counts, "severity", ["measure"]), "severity", ["measure"]
    )
    measures_df = create_literal_df(
        accidents.sparkSession,
        [{"measure": name} for name in measures],
        "measure string",
    )
    return measures_df.join(broadcast(correlations), "measure", "left").select(
        "measure", coalesce("n", lit(0)).alias("n"), col("statistic").alias("rho")
    )


def weather_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rank correlation of each weather measure with severity."""
    return severity_correlations(read_dataset(spark, data_dir, "accidents"), MEASURES)


def sampled_rank_correlation(
    spark: SparkSession, data_dir: str, sample_size: int = 200_000, seed: int = 3
) -> DataFrame:
    """Compute the rank correlation of visibility with severity on a reproducible sample."""
    accidents = read_dataset(spark, data_dir, "accidents")
    row_count, population_size = accidents.agg(
        count("*"), count_if(is_present(col("visibility_mi")))
    ).first()
    fraction = min(1.0, sample_size / max(row_count, 1))
    sample = accidents.filter(is_sampled("id", fraction, seed, "sample"))
    return severity_correlations(sample, ("visibility_mi",)).select(
        lit(population_size).cast("bigint").alias("population"), "n", "rho"
    )


def visibility_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median visibility by severity and weather bucket, with an ``All`` rollup."""
    group_cols = ["severity", "weather_bucket"]
    accidents = with_weather_bucket(read_dataset(spark, data_dir, "accidents"))
    counts = value_counts(accidents, ["visibility_mi"], group_cols).withColumn(
        "weather_bucket", explode(array("weather_bucket", lit("All")))
    )
    return medians(counts, group_cols).select(
        *group_cols, "n", col("median").alias("median_visibility_mi")
    )
