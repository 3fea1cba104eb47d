"""Accident summary statistics by location and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    month,
    struct,
    try_divide,
    when,
    year,
)

from roadpulse.functions.times import is_night_hour
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.ranking import top_n, top_per_group
from roadpulse.operators.totals import (
    TOTALS,
    merged_totals,
    severity_totals,
    with_ratios,
)
from roadpulse.plans.ingest.corrections import store_archive
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse


def hourly_profile(accidents: DataFrame) -> DataFrame:
    """Count accidents by ``state`` and ``hour`` of day. Hours with no accidents are omitted."""
    hour = F.hour("start_time").alias("hour")
    return accidents.groupBy("state", hour).agg(count("*").alias("accidents"))


def busiest_states_profile(hourly_counts: DataFrame, num_states: int = 20) -> DataFrame:
    """Filter hourly counts to the top states by accident count, adding their totals and ranks."""
    state_totals = hourly_counts.groupBy("state").agg(
        collect_list(struct("hour", "accidents")).alias("hours"),
        F.sum("accidents").alias("state_total"),
    )
    top_states = top_n(
        state_totals, [desc("state_total"), "state"], num_states, "state_rank"
    )
    return top_states.select("state", inline("hours"), "state_total", "state_rank")


def yearly_counts(archive: DataFrame, state: str) -> DataFrame:
    """Count one state's accidents per year. The filter enables partition pruning on the archive."""
    state_accidents = archive.filter(col("state") == state)
    return state_accidents.groupBy("year").agg(count("*").alias("accidents"))


def run_monthly_totals(accidents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write totals per state and month so that rollups need not rescan the accidents."""
    table = warehouse[layouts.MONTHLY_TOTALS]
    year_month = (year("start_time").alias("year"), month("start_time").alias("month"))
    table.replace(accidents.groupBy("state", *year_month).agg(*severity_totals()))
    return table.read()


def roll_up(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly totals per state and year, per state, and overall."""
    level = lit(["state_year", "state", "all"])[grouping("state") + grouping("year")]
    merged = monthly_totals.rollup("state", "year").agg(
        level.alias("level"), *merged_totals()
    )
    return with_ratios(merged.select("level", "state", "year", *TOTALS))


def city_leaders(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Return the top cities by accident count, with their mean severity."""
    city_stats = (
        read_dataset(spark, data_dir, "accidents")
        .groupBy("city", "state")
        .agg(count("*").alias("accidents"), avg("severity").alias("avg_severity"))
    )
    return top_n(city_stats, [desc("accidents"), "city", "state"], size)


def state_yearly_counts(
    spark: SparkSession, data_dir: str, state: str = "FL"
) -> DataFrame:
    """Write the archive partitioned by state and year, then return one state's yearly counts."""
    archive = store_archive(
        read_dataset(spark, data_dir, "accidents"), Warehouse.scratch(spark)
    )
    return yearly_counts(archive.read(), state)


def state_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident count, mean severity and severe accident ratio per state."""
    totals = (
        read_dataset(spark, data_dir, "accidents")
        .groupBy("state")
        .agg(*severity_totals())
    )
    return with_ratios(totals).select(
        "state", "accidents", "avg_severity", "severe_ratio"
    )


def peak_hours_by_state(
    spark: SparkSession, data_dir: str, num_hours: int = 3
) -> DataFrame:
    """Return each state's top hours by accident count. Ties share a rank and are all kept."""
    hourly_counts = hourly_profile(read_dataset(spark, data_dir, "accidents"))
    return top_per_group(
        hourly_counts, ["state"], [desc("accidents")], num_hours, keep_ties=True
    )


def state_hour_heatmap(
    spark: SparkSession, data_dir: str, num_states: int = 20
) -> DataFrame:
    """Return counts by hour of day for the states with the most accidents."""
    hourly_counts = hourly_profile(read_dataset(spark, data_dir, "accidents"))
    return busiest_states_profile(hourly_counts, num_states)


def severe_ratio_by_weather_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severe ratio by weather bucket and day/night. Null ``is_night`` counts as day."""
    light = when(col("is_night") == 1, "Night").otherwise("Day").alias("light")
    accidents = with_weather_bucket(read_dataset(spark, data_dir, "accidents"))
    totals = accidents.groupBy("weather_bucket", light).agg(*severity_totals())
    return with_ratios(totals).select(
        "weather_bucket", "light", "accidents", "severe_ratio"
    )


def weather_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's free-text weather condition and its weather bucket."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return with_weather_bucket(accidents.select("id", "weather_condition"))


def merge_severity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly severity totals and roll them up per state and year, per state, and overall."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return roll_up(run_monthly_totals(accidents, Warehouse.scratch(spark)))


def night_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the sunset-based and hour-based night flags per state and month.

    Models are trained on the sunset-based flag but replayed events use the hour-based one, so
    disagreement is training-serving skew that affects every live score.
    """
    sunset_flag = col("is_night") == 1
    hour_flag = is_night_hour(F.hour("start_time"))
    conditions = {
        "both_night": sunset_flag & hour_flag,
        "both_day": ~sunset_flag & ~hour_flag,
        "flag_only": sunset_flag & ~hour_flag,
        "clock_only": ~sunset_flag & hour_flag,
        "unknown": sunset_flag.isNull(),
    }
    match_count = col("both_night") + col("both_day")
    non_null_count = match_count + col("flag_only") + col("clock_only")
    return (
        read_dataset(spark, data_dir, "accidents")
        .groupBy("state", month("start_time").alias("month"))
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .withColumn("agreement", try_divide(match_count, non_null_count))
    )
