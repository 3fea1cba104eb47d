"""Reports on raw delivery data, with minimal validation and no deduplication.

They do not depend on cleaning, so they are available early and reflect what the supplier actually
sent. Each job aggregates rejected and accepted lines together, which gives exact line counts
without a second pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    trim,
    when,
)

from roadpulse.functions.parsing import to_integer
from roadpulse.functions.severity import is_severe, is_valid_severity
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.ranking import top_n
from roadpulse.operators.totals import severity_totals, with_ratios
from roadpulse.scratch import checkpoint, materialize, create_scratch_folder
from roadpulse.session import run_concurrently
from roadpulse.sources.accident_csv import HEADER, MALFORMED, WELL_FORMED, well_formed
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.tsv import round_to_four_decimals, write_tsv

logger = logging.getLogger(__name__)

STATUS_OK = "ok"
GROUPINGS = ("weather", "state", "city", "hour")
STATE_HOUR_FOLDER = "state_hour"
TOP_STREETS_FOLDER = "top_streets"
TOP_STREETS = 25
MIN_STREET_COUNT = 20


@dataclass(frozen=True)
class Report:
    """A job's unrounded result (``rows``) and its input line counts by status (``lines``)."""

    rows: DataFrame
    lines: dict[str, int]


def severity_folder(grouping: str) -> str:
    return f"severity_by_{grouping}"


def materialize_report_fields(records: DataFrame) -> DataFrame:
    """Materialize only the columns the reports need, for reuse across reports on one delivery."""
    columns = ("severity", "start_time", "street", "city", "state", "weather_condition")
    return materialize(records.select("shape", *columns))


def validate_report_records(records: DataFrame) -> DataFrame:
    """Trim the columns used by the reports and add a validation ``status``.

    A line is ok if it is well-formed and has a valid severity, a valid hour and a non-empty state.
    The date and coordinates are not validated.
    """
    trimmed = records.withColumns(
        {
            "severity": to_integer(col("severity")),
            "hour": trim("start_time").substr(12, 2),
            **{
                name: coalesce(trim(name), lit(""))
                for name in ("street", "city", "state")
            },
        }
    )
    is_valid = (
        is_valid_severity()
        & col("hour").rlike(r"^([01]\d|2[0-3])")
        & (col("state") != "")
    )
    shape = col("shape")
    status = when(shape == HEADER, HEADER).when(
        (shape == WELL_FORMED) & is_valid, STATUS_OK
    )
    return trimmed.withColumn("status", status.otherwise(MALFORMED))


def run_state_hour_counts(
    records: DataFrame, output_path: str, overwrite: bool = True
) -> Report:
    """Write accident counts by state and two-digit hour, keeping each state's rows in one file."""
    totals = checkpoint(
        _aggregate_by_status(validate_report_records(records), ["state", "hour"])
    )
    counts = _filter_accepted(totals).select("state", "hour", "accidents")
    write_tsv(
        counts.repartition("state").sortWithinPartitions("state", "hour"),
        output_path,
        overwrite,
    )
    return Report(
        counts.withColumn("hour", col("hour").cast("int")), _count_lines(totals)
    )


def run_severity_stats(
    records: DataFrame,
    output_path: str,
    groupings: Sequence[str] = ("weather",),
    overwrite: bool = True,
) -> Report:
    """Write key, count, mean severity and severe ratio to a folder per grouping, in one scan."""
    group_keys = {
        "weather": col("weather_bucket"),
        "state": col("state"),
        "city": concat_ws(", ", "city", "state"),
        "hour": col("hour"),
    }
    if not groupings or set(groupings) - set(group_keys):
        raise ValueError(
            f"groupings must be among {', '.join(group_keys)}, got {groupings}"
        )
    group_structs = [
        struct(lit(name).alias("group_by"), key.alias("group_key"))
        for name, key in group_keys.items()
        if name in groupings
    ]
    exploded = with_weather_bucket(validate_report_records(records)).select(
        "status", "severity", inline(array(*group_structs))
    )
    totals = checkpoint(
        _aggregate_by_status(exploded, ["group_key"], always=["group_by"])
    )
    stats = with_ratios(_filter_accepted(totals)).select(
        "group_by", "group_key", "accidents", "avg_severity", "severe_ratio"
    )

    def write_grouping(grouping: str) -> None:
        group_stats = stats.filter(col("group_by") == grouping).sortWithinPartitions(
            "group_key"
        )
        folder = f"{output_path}/{severity_folder(grouping)}"
        write_tsv(
            group_stats.select("group_key", "accidents", *_ratio_fields()),
            folder,
            overwrite,
        )

    count_job = partial(_count_lines, totals.filter(col("group_by") == groupings[0]))
    write_jobs = [partial(write_grouping, grouping) for grouping in set(groupings)]
    line_counts, *_ = run_concurrently(records.sparkSession, count_job, *write_jobs)
    return Report(stats, line_counts)


def run_top_streets(
    records: DataFrame,
    output_path: str,
    size: int = TOP_STREETS,
    min_count: int = MIN_STREET_COUNT,
    overwrite: bool = True,
) -> Report:
    """Write the streets with the highest severity sum to one file, in rank order."""
    key_cols = ["street", "city", "state"]
    place = concat_ws("|", *key_cols)
    sort_order = [
        desc("severity_sum"),
        desc("accidents"),
        desc("severe"),
        place.desc(),
        *key_cols,
    ]
    is_ok = col("status") == STATUS_OK
    is_eligible = (col("street") != "") & (col("accidents") >= min_count)
    # Sort the header and malformed groups first so the same pass also returns their counts.
    totals = _aggregate_by_status(validate_report_records(records), key_cols).filter(
        ~is_ok | is_eligible
    )
    top_totals = checkpoint(totals.orderBy(is_ok, *sort_order).limit(size + 2))
    ranked = with_ratios(
        top_n(_filter_accepted(top_totals), sort_order, size)
    ).withColumnRenamed("severity_sum", "severity_score")
    output_cols = (
        "rank",
        "severity_score",
        "accidents",
        *_ratio_fields(),
        place.alias("place"),
    )
    write_tsv(
        ranked.select(*output_cols).sortWithinPartitions("rank"), output_path, overwrite
    )
    top_streets = ranked.select(
        "rank", *key_cols, "severity_score", "accidents", "avg_severity", "severe_ratio"
    )
    return Report(top_streets, _count_lines(top_totals, statuses=(MALFORMED, HEADER)))


def state_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines by state and hour of day."""
    output_path = f"{create_scratch_folder(spark, 'reports')}/{STATE_HOUR_FOLDER}"
    return run_state_hour_counts(_read_records(spark, data_dir), output_path).rows


def severity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accepted line count, mean severity and severe ratio for each of ``GROUPINGS``."""
    output_path = create_scratch_folder(spark, "reports")
    return run_severity_stats(
        _read_records(spark, data_dir), output_path, GROUPINGS
    ).rows


def top_dangerous_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 streets by severity sum, among those with at least 20 accepted lines."""
    output_path = f"{create_scratch_folder(spark, 'reports')}/{TOP_STREETS_FOLDER}"
    return run_top_streets(_read_records(spark, data_dir), output_path).rows


def csv_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, accepted and malformed lines in each delivered file."""
    counters = {"headers": HEADER, "ok": STATUS_OK, "malformed": MALFORMED}
    return (
        validate_report_records(_read_records(spark, data_dir))
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            *[
                count_if(col("status") == status).alias(name)
                for name, status in counters.items()
            ],
        )
    )


def raw_state_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severity statistics by state, without trimming or validating field values."""
    return (
        well_formed(_read_records(spark, data_dir))
        .withColumn("severity", to_integer(col("severity")))
        .groupBy("state")
        .agg(
            count("*").alias("accidents"),
            avg("severity").alias("avg_severity"),
            (count_if(is_severe()) / count("*")).alias("severe_ratio"),
        )
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Delivery.from_data_folder(spark, data_dir).records


def _aggregate_by_status(
    validated: DataFrame, keys: Sequence[str], always: Sequence[str] = ()
) -> DataFrame:
    """Aggregate accepted lines by ``keys``, and each other status into one row with null keys.

    Lines of every status are also grouped by the ``always`` columns.
    """
    group_cols = [when(col("status") == STATUS_OK, col(key)).alias(key) for key in keys]
    return validated.groupBy("status", *always, *group_cols).agg(*severity_totals())


def _filter_accepted(tally: DataFrame) -> DataFrame:
    return tally.filter(col("status") == STATUS_OK)


def _count_lines(
    tally: DataFrame, statuses: Sequence[str] = (STATUS_OK, MALFORMED, HEADER)
) -> dict[str, int]:
    counts_by_status = dict(tally.groupBy("status").sum("accidents").collect())
    line_counts = {status: counts_by_status.get(status, 0) for status in statuses}
    logger.info("lines read: %s", line_counts)
    return line_counts


def _ratio_fields() -> list[Column]:
    return [
        round_to_four_decimals("avg_severity"),
        round_to_four_decimals("severe_ratio"),
    ]
