from unittest.mock import Mock

import pytest

from roadpulse.plans.reports import changes
from roadpulse.schemas import REPORT_CHANGES_SCHEMA
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.table import Table
from tests.builders import START_TIME, make_df
from tests.compare import assert_matches_sql, collect_sorted_rows


def test_late_and_duplicate_changes_match_full_log_replay(
    spark, awkward_dir, warehouse
):
    reports = read_dataset(spark, awkward_dir, "incident_reports")
    change_log = read_dataset(spark, awkward_dir, "report_changes")
    for batch in (
        change_log.filter("change_id > 200"),
        change_log.filter("change_id < 300"),
    ):
        merged_df = changes.run_change_log(reports, batch, warehouse)

    numeric_cols = ("report_id", "severity", "vehicles_involved", "repair_cost_usd")
    actual = merged_df.select(*numeric_cols, "road.state", "road.features")
    assert_matches_sql(actual, "apply_report_changes", awkward_dir)
    unchanged_dfs = [
        df.join(change_log, "report_id", "left_anti") for df in (merged_df, reports)
    ]
    assert collect_sorted_rows(unchanged_dfs[0]) == collect_sorted_rows(
        unchanged_dfs[1]
    )


def test_bulk_update_counts_affected_rows_and_preserves_other_fields(
    spark, awkward_dir, warehouse
):
    reports = read_dataset(spark, awkward_dir, "incident_reports")
    table = warehouse[layouts.REPORTS]
    assert changes.run_bulk_update(
        warehouse, "FL", 2, min_severity=3, snapshot=reports
    ) == {
        "updated": reports.filter("road.state = 'FL'").count(),
        "deleted": reports.filter("severity < 3").count(),
    }
    expected = reports.filter("severity >= 3 OR severity IS NULL").drop(
        "vehicles_involved"
    )
    assert collect_sorted_rows(
        table.read().drop("vehicles_involved", "bucket")
    ) == collect_sorted_rows(expected)


def test_replay_preserves_bulk_update_and_single_change_rewrites_one_bucket(
    spark, sample_dir, warehouse, monkeypatch
):
    def apply_changes(batch):
        return collect_sorted_rows(changes.run_change_log(reports, batch, warehouse))

    def make_upsert(report_id):
        return make_df(
            spark,
            REPORT_CHANGES_SCHEMA,
            [(report_id, report_id, START_TIME, "upsert", 4)],
        )

    reports = read_dataset(spark, sample_dir, "incident_reports")
    change_log = read_dataset(spark, sample_dir, "report_changes")
    table = warehouse[layouts.REPORTS]
    after_log = apply_changes(change_log)
    deleted_count = changes.run_bulk_update(warehouse)["deleted"]
    after_bulk = collect_sorted_rows(table.read().drop("bucket"))
    files = set(table.read().inputFiles())
    assert deleted_count and len(after_bulk) == len(after_log) - deleted_count
    assert (
        apply_changes(change_log) == after_bulk
        and set(table.read().inputFiles()) == files
    )

    assert apply_changes(change_log.union(make_upsert(10**15)))[:-1] == after_bulk
    assert len(files - set(table.read().inputFiles())) == 1

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "rewrite", Mock(side_effect=OSError))
        apply_changes(make_upsert(10**15 + 1))
    assert [row[0] for row in apply_changes(change_log)[len(after_bulk) :]] == [
        10**15,
        10**15 + 1,
    ]
