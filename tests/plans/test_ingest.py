import os
from pathlib import Path

import pytest

from roadpulse.plans.ingest import catalog
from roadpulse.plans.ingest.audits import run_quarantine
from roadpulse.plans.ingest.cleaning import run_cleaning
from roadpulse.plans.ingest.corrections import (
    accident_upsert,
    clean_delivery,
    run_upsert,
)
from roadpulse.schemas import CSV_HEADER
from roadpulse.sources import layouts
from roadpulse.sources.delivery import RAW_FOLDER, Delivery
from roadpulse.sources.table import Table
from roadpulse.sources.warehouse import Warehouse
from tests.builders import make_csv_line, make_delivery, write_csv
from tests.compare import collect_sorted_rows


def list_partition_folders(warehouse):
    root = Path(warehouse[layouts.ARCHIVE].path)
    return {str(file.parent.relative_to(root)) for file in root.rglob("*.parquet")}


def test_rerun_overwrites_archive_and_appends_to_run_log(spark, warehouse):
    run_cleaning(make_delivery(spark, make_csv_line(state="TX")), warehouse)
    lines = (
        CSV_HEADER,
        make_csv_line(severity="9"),
        make_csv_line(severity="4"),
        make_csv_line(),
        "",
    )
    result = run_cleaning(make_delivery(spark, *lines), warehouse)

    assert list_partition_folders(warehouse) == {"state=FL/year=2024"}
    valid_rows = collect_sorted_rows(
        result.accidents, "severity", "duration_min", "weather_bucket"
    )
    assert valid_rows == [(4, 30.5, "Rain")]
    dropped_counts = warehouse[layouts.RUN_LOG].read().filter("key = 'dropped_rows'")
    assert collect_sorted_rows(dropped_counts, "value") == [(0,), (3,)]


def test_quarantine_records_first_failed_rule_per_line(spark, warehouse):
    expected = [
        (CSV_HEADER, "header"),
        ("a,b", "malformed"),
        (make_csv_line(severity="0", state="F"), "severity"),
        (make_csv_line(start_time="2023-02-29 10:00:00", start_lat=""), "start_time"),
        (make_csv_line(start_lng="-59.9", state=""), "location"),
        (make_csv_line(state="FLA"), "state"),
        (make_csv_line(severity="3"), "duplicate"),
    ]
    delivery = make_delivery(spark, make_csv_line(), *dict(expected))
    assert collect_sorted_rows(
        run_quarantine(delivery, warehouse), "line", "reason"
    ) == sorted(expected)


def test_rerun_completes_interrupted_upsert(spark, warehouse, monkeypatch):
    initial_delivery = make_delivery(
        spark, make_csv_line(id="moves"), make_csv_line(id="stays", state="GA")
    )
    run_cleaning(initial_delivery, warehouse)
    corrections = [
        make_csv_line(id=accident_id, state="TX")
        for accident_id in ("moves", "new", "")
    ]
    updates = clean_delivery(make_delivery(spark, *corrections))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "drop_partitions", raise_interrupted)
        run_upsert(updates, warehouse)
    run_upsert(updates, warehouse)

    archive_rows = collect_sorted_rows(warehouse[layouts.ARCHIVE].read(), "id", "state")
    assert archive_rows == [("moves", "TX"), ("new", "TX"), ("stays", "GA")]
    assert list_partition_folders(warehouse) == {
        "state=GA/year=2024",
        "state=TX/year=2024",
    }


def test_upsert_result_is_unchanged_above_broadcast_threshold(
    spark, awkward_dir, configure
):
    expected = collect_sorted_rows(accident_upsert(spark, awkward_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "60")
    assert collect_sorted_rows(accident_upsert(spark, awkward_dir)) == expected


def test_landing_refuses_to_overwrite_its_own_input(spark, warehouse):
    landing_path = Path(warehouse.path(RAW_FOLDER, "today.csv"))
    with pytest.raises(ValueError, match="own input"):
        Delivery.from_csv(spark, write_csv(landing_path, [make_csv_line()])).land(
            warehouse
        )
    assert landing_path.exists()


def test_external_tables_refresh_partitions_and_keep_files_on_drop(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "a relative path"))
    delivery = make_delivery(
        spark, CSV_HEADER, make_csv_line().replace("Main St", 'a"b,"'), "cut,short"
    )
    delivery.land(warehouse)
    run_cleaning(delivery, warehouse)
    raw = ("accidents_raw", None, None, 1)
    with catalog.temporary_database(spark) as database:
        catalog.register_tables(warehouse, database)
        assert collect_sorted_rows(catalog.count_table_rows(spark, database)) == [
            ("accidents", "FL", 2024, 1),
            raw,
        ]

        run_upsert(
            clean_delivery(make_delivery(spark, make_csv_line(state="fl"))), warehouse
        )
        catalog.register_tables(warehouse, database)
        assert collect_sorted_rows(catalog.count_table_rows(spark, database)) == [
            ("accidents", "fl", 2024, 1),
            raw,
        ]
    assert list_partition_folders(warehouse) == {"state=fl/year=2024"}
