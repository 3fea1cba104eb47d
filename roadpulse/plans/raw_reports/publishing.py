"""Load the tab-separated reports into typed views."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, regexp_extract

from roadpulse.functions.times import utc_now
from roadpulse.plans.raw_reports import counting
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.tsv import read_tsv
from roadpulse.sources.warehouse import Warehouse

REPORTS_FOLDER = "reports"
PUBLISHED_GROUPINGS = ("weather", "state", "hour")

_RATIOS = "accidents bigint, avg_severity double, severe_ratio double"
# Split on the last two pipe delimiters, because a street name may itself contain pipes.
_PLACE_PATTERN = r"(?s)^(.*)\|([^|]*)\|([^|]*)\z"


def run_publishing(reports_dir: str, warehouse: Warehouse) -> None:
    """Overwrite the state-hour, severity and street views with the reports in ``reports_dir``."""
    spark = warehouse.spark

    def read_report(folder: str, schema: str) -> DataFrame:
        return read_tsv(spark, f"{reports_dir}/{folder}", schema).withColumn(
            "loaded_at", utc_now()
        )

    state_hours = read_report(
        counting.STATE_HOUR_FOLDER, "state string, hour int, accidents bigint"
    )
    stats = [
        read_report(
            counting.severity_folder(grouping), f"group_key string, {_RATIOS}"
        ).withColumn("group_by", lit(grouping))
        for grouping in PUBLISHED_GROUPINGS
    ]
    streets = read_report(
        counting.TOP_STREETS_FOLDER,
        f"rank int, severity_score bigint, {_RATIOS}, place string",
    )
    place_cols = {
        name: regexp_extract("place", _PLACE_PATTERN, group_index)
        for group_index, name in enumerate(("street", "city", "state"), start=1)
    }
    run_concurrently(
        spark,
        partial(warehouse[layouts.STATE_HOURS].replace, state_hours),
        partial(
            warehouse[layouts.SEVERITY_STATS].replace,
            reduce(DataFrame.unionByName, stats),
        ),
        partial(
            warehouse[layouts.TOP_STREETS].replace, streets.withColumns(place_cols)
        ),
    )


def published_rows(warehouse: Warehouse) -> DataFrame:
    """Union the three views, identifying each row by ``view_name`` and ``item``."""
    metric_cols = ("accidents", "avg_severity", "severe_ratio")
    state_hours = warehouse[layouts.STATE_HOURS].read()
    stats = warehouse[layouts.SEVERITY_STATS].read()
    streets = warehouse[layouts.TOP_STREETS].read()
    views = [
        state_hours.select(
            lit("state_hour").alias("view_name"),
            format_string("%s:%02d", "state", "hour").alias("item"),
            "accidents",
        ),
        stats.select(
            concat(lit("severity_"), "group_by").alias("view_name"),
            col("group_key").alias("item"),
            *metric_cols,
        ),
        streets.select(
            lit("top_streets").alias("view_name"),
            col("rank").cast("string").alias("item"),
            *metric_cols,
            *("severity_score", "street", "city", "state"),
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), views
    )


def publish_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw delivery reports, publish them as views, and return all published rows."""
    warehouse = Warehouse.scratch(spark)
    reports_dir = warehouse.path(REPORTS_FOLDER)
    records = counting.materialize_report_fields(
        Delivery.from_data_folder(spark, data_dir).records
    )
    run_concurrently(
        spark,
        lambda: counting.run_state_hour_counts(
            records, f"{reports_dir}/{counting.STATE_HOUR_FOLDER}"
        ),
        lambda: counting.run_severity_stats(records, reports_dir, PUBLISHED_GROUPINGS),
        lambda: counting.run_top_streets(
            records, f"{reports_dir}/{counting.TOP_STREETS_FOLDER}"
        ),
    )
    run_publishing(reports_dir, warehouse)
    return published_rows(warehouse)
