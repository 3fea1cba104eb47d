"""Apply change logs and bulk updates to the report store.

A change log is an ordered sequence per report, but replaying it sequentially would send all changes
for a hot key to one task. The final state can be computed with aggregations alone. A report's
*current lifecycle* starts at the first upsert after its last delete, or at the stored document if
there is no delete. A replace within that lifecycle discards all earlier state. After that, the
latest severity wins, vehicle increments are summed, and features are appended in order.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from roadpulse.functions.times import epoch_micros, interval_seconds, utc_now, wall_time
from roadpulse.operators.documents import increment, push, set_field
from roadpulse.operators.joins import lookup_join, filter_by_batch_keys, anti_join
from roadpulse.scratch import checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.buckets import BucketSpec
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.files import Location
from roadpulse.sources.table import Table, collect_partition_labels
from roadpulse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_KEY = ["report_id"]
_UP_TO_DATE = "up to date"


def apply_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log to the reports. Each ``change_id`` must occur only once."""
    change_log = changes.withColumn("position", _log_position())
    lifecycles = checkpoint(_resolve_lifecycles(reports, change_log))
    is_reset = col("fresh_from").isNotNull()
    base_cols = {name: when(~is_reset, col(name)) for name in reports.columns[1:]}
    base_cols["severity"] = when(is_reset, col("fresh_severity")).otherwise(
        col("severity")
    )
    documents = (
        reports.join(
            lifecycles.join(
                _aggregate_edits(change_log, lifecycles), "report_id", "left"
            ),
            "report_id",
            "full",
        )
        .filter(coalesce("is_alive", lit(True)))
        .withColumns(base_cols)
    )
    added_vehicles = col("added_vehicles")
    pushed_features = col("pushed_features")
    documents = set_field(documents, "severity", col("last_set"), col("is_set"))
    documents = increment(
        documents, "vehicles_involved", added_vehicles, added_vehicles.isNotNull()
    )
    documents = push(
        documents, "road.features", pushed_features, size(pushed_features) > 0
    )
    return documents.select(*reports.columns)


class ReportStore:
    """Maintains the current reports, which always equal the originals plus all journaled changes.

    All three tables are bucketed by report, so a change reads and writes only its own bucket.
    """

    def __init__(self, warehouse: Warehouse, snapshot: DataFrame | None = None):
        """Open the store, loading the original reports from ``snapshot`` only if it is new."""
        self._originals = warehouse[layouts.ORIGINAL_REPORTS]
        self._journal = warehouse[layouts.REPORT_JOURNAL]
        self._current = warehouse[layouts.REPORTS]
        self._buckets = BucketSpec(self._originals)
        self._state = Location(warehouse.spark, f"{self._originals.path}/_state")
        self._journal.recover()
        if not self._buckets.are_filled():
            if snapshot is None:
                raise FileNotFoundError(
                    f"{self._current.path} has not been written yet"
                )
            self._buckets.fill(snapshot)

    def read(self) -> DataFrame:
        if not self._is_up_to_date():
            self._rebuild()
        return self._current.read().drop("bucket")

    def last_change(self) -> datetime | None:
        return self._journal.read().agg(F.max("changed_at")).first()[0]

    def record(self, changes: DataFrame) -> None:
        """Append new, deduplicated changes to the journal and recompute the affected reports."""
        new_changes = checkpoint(self._buckets.assign(changes.distinct()))
        if self._journal.exists():
            journaled = self._rows_about(self._journal, new_changes)
            new_changes = checkpoint(
                anti_join(new_changes, journaled, self._journal.layout.keys)
            )
        buckets = self._journal.partitions_of(new_changes)
        was_up_to_date = self._is_up_to_date()
        if buckets:
            # Mark the current reports as stale so the next job rebuilds them if this one fails.
            self._state.write_text("")
            self._journal.append(new_changes)
            self._journal.compact(buckets)
        if not was_up_to_date:
            self._rebuild()
        elif buckets:
            sources = [
                self._rows_about(table, new_changes)
                for table in (self._originals, self._journal)
            ]
            recomputed = self._after(*sources)
            self._current.rewrite(
                buckets,
                lambda existing: anti_join(existing, new_changes, _KEY).union(
                    recomputed
                ),
            )
            self._state.write_text(_UP_TO_DATE)

    def _rebuild(self) -> None:
        self._current.replace(self._after(self._originals.read(), self._journal.read()))
        self._state.write_text(_UP_TO_DATE)

    def _after(self, originals: DataFrame, journal: DataFrame) -> DataFrame:
        if not self._journal.exists():
            return originals
        return self._buckets.assign(apply_changes(originals.drop("bucket"), journal))

    def _is_up_to_date(self) -> bool:
        return self._state.exists() and self._state.read_text() == _UP_TO_DATE

    @staticmethod
    def _rows_about(table: Table, changes: DataFrame) -> DataFrame:
        return filter_by_batch_keys(
            table.read_partitions(collect_partition_labels(changes, col("bucket"))),
            changes,
            *_KEY,
        )


def run_change_log(
    snapshot: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply a change log to the report store, initializing a new store from ``snapshot``.

    Reapplying a log is idempotent, and late-arriving changes are still applied in timestamp
    order.
    """
    store = ReportStore(warehouse, snapshot)
    store.record(changes)
    return store.read()


def run_bulk_update(
    warehouse: Warehouse,
    state: str = "TX",
    vehicles: int = 1,
    min_severity: int = 2,
    snapshot: DataFrame | None = None,
) -> dict[str, int]:
    """Add vehicles to one state's reports, then delete all reports below ``min_severity``.

    Both operations are journaled as per-report changes, with negative ids and a timestamp later
    than every existing entry, so a replay cannot undo them. A new store is initialized from
    ``snapshot``. Returns the updated and deleted counts.
    """
    store = ReportStore(warehouse, snapshot)
    in_state = col("road.state") == state
    is_low_severity = col("severity") < min_severity
    predicates = {"add_vehicles": in_state, "delete": is_low_severity}
    change_structs = [
        when(
            predicate,
            expr(f"struct({change_id} AS change_id, '{change_type}' AS change_type)"),
        )
        for change_id, (change_type, predicate) in enumerate(
            predicates.items(), start=-len(predicates)
        )
    ]
    change_cols = {
        "changed_at": greatest(
            utc_now(), wall_time(store.last_change()) + interval_seconds(1)
        ),
        "severity": lit(None).cast("int"),
        "vehicles": lit(vehicles),
        "feature": lit(None).cast("string"),
    }
    matched = store.read().select(
        "report_id", inline(array_compact(array(*change_structs)))
    )
    changes = checkpoint(matched.withColumns(change_cols))
    store.record(changes)
    counts = changes.agg(
        *[count_if(col("change_type") == change_type) for change_type in predicates]
    ).first()
    change_counts = dict(zip(("updated", "deleted"), counts))
    logger.info("reports changed: %s", change_counts)
    return change_counts


def apply_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log and return the resulting reports."""
    reports = run_change_log(
        read_dataset(spark, data_dir, "incident_reports"),
        read_dataset(spark, data_dir, "report_changes"),
        Warehouse.scratch(spark),
    )
    numeric_cols = ("severity", "vehicles_involved", "repair_cost_usd")
    return reports.select("report_id", *numeric_cols, "road.state", "road.features")


def bulk_update_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a vehicle to each Texas report, delete reports below severity 2, and return the rest."""
    warehouse = Warehouse.scratch(spark)
    run_bulk_update(
        warehouse, snapshot=read_dataset(spark, data_dir, "incident_reports")
    )
    reports = warehouse[layouts.REPORTS].read()
    return reports.select(
        "report_id", "severity", "vehicles_involved", "road.state", "road.features"
    )


def _log_position() -> Column:
    """Encode the (``changed_at``, ``change_id``) order as one number, to aggregate without sorting."""
    micros = epoch_micros(col("changed_at")).cast("decimal(18,0)")
    return micros * expr(f"{2**64}BD") + col("change_id")


def _position_of(change_type: str) -> Column:
    return when(col("change_type") == change_type, col("position"))


def _resolve_lifecycles(reports: DataFrame, change_log: DataFrame) -> DataFrame:
    """Resolve the current lifecycle of each changed report.

    ``is_alive`` is true if the report exists at the end of the log. ``fresh_from`` is the log
    position at which it was last created or replaced, if any.
    """
    last_resets = checkpoint(
        change_log.groupBy("report_id").agg(
            F.max(_position_of("delete")).alias("deleted"),
            F.max(_position_of("replace")).alias("replaced"),
            max_by("severity", _position_of("replace")).alias("replaced_severity"),
        )
    )
    delete_position = col("deleted")
    upserts = change_log.filter(col("change_type") == "upsert")
    first_upserts = (
        lookup_join(
            upserts,
            last_resets.select("report_id", "deleted"),
            ["report_id"],
            "change_id",
        )
        .filter(delete_position.isNull() | (col("position") > delete_position))
        .groupBy("report_id")
        .agg(
            F.min("position").alias("upserted"),
            min_by("severity", "position").alias("upserted_severity"),
        )
    )
    stored_ids = reports.select("report_id", lit(True).alias("is_stored"))
    original_exists = col("is_stored").isNotNull() & delete_position.isNull()
    insert_position = when(~original_exists, col("upserted"))
    is_replaced = original_exists | (col("replaced") > insert_position)
    return (
        last_resets.join(first_upserts, "report_id", "left")
        .join(stored_ids, "report_id", "left")
        .select(
            "report_id",
            (original_exists | insert_position.isNotNull()).alias("is_alive"),
            when(is_replaced, col("replaced"))
            .otherwise(insert_position)
            .alias("fresh_from"),
            when(is_replaced, col("replaced_severity"))
            .otherwise(col("upserted_severity"))
            .alias("fresh_severity"),
        )
    )


def _aggregate_edits(change_log: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Aggregate the net edits to each active report since it was last created or replaced.

    Only features that appear in the final document are collected into a list.
    """
    change_type = col("change_type")
    reset_position = col("fresh_from")
    is_push = (change_type == "push_feature") & col("feature").isNotNull()
    pushed_features = collect_list(when(is_push, struct("position", "feature")))
    added_vehicles = when(change_type == "add_vehicles", coalesce("vehicles", lit(0)))
    active_reports = lifecycles.filter("is_alive").select("report_id", "fresh_from")
    return (
        lookup_join(change_log, active_reports, ["report_id"], "change_id")
        .filter(reset_position.isNull() | (col("position") > reset_position))
        .groupBy("report_id")
        .agg(
            bool_or(change_type == "set_severity").alias("is_set"),
            max_by("severity", _position_of("set_severity")).alias("last_set"),
            F.sum(added_vehicles).alias("added_vehicles"),
            sort_array(pushed_features)["feature"].alias("pushed_features"),
        )
    )
