from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from roadpulse.plans.raw_reports import counting, publishing
from roadpulse.schemas import CSV_HEADER
from roadpulse.sources import layouts
from tests.builders import make_csv_line, make_delivery
from tests.compare import collect_sorted_rows

LINES = (
    CSV_HEADER,
    "too,short",
    make_csv_line(severity="5"),
    *[make_csv_line(severity=severity) for severity in "224"],
    make_csv_line(
        street="A|B", state=" FLA ", start_time="2023-02-31 07:00:00", start_lat=""
    ),
    make_csv_line(street=" ", weather_condition=""),
)


@pytest.fixture(scope="module")
def records(spark):
    return make_delivery(spark, *LINES).records


def read_output_lines(output_dir):
    files = sorted(Path(output_dir).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_state_hour_job_writes_counts_and_returns_line_counters(records, tmp_path):
    report = counting.run_state_hour_counts(records, str(tmp_path))
    assert sorted(read_output_lines(tmp_path)) == ["FL\t17\t4", "FLA\t07\t1"]
    assert report.lines == {"ok": 5, "malformed": 2, "header": 1}


def test_existing_output_raises_when_overwrite_is_disabled(records, tmp_path):
    counting.run_severity_stats(records, str(tmp_path), overwrite=False)
    with pytest.raises(AnalysisException, match="already exists"):
        counting.run_severity_stats(records, str(tmp_path), overwrite=False)
    output_lines = sorted(read_output_lines(tmp_path / "severity_by_weather"))
    assert output_lines == ["Rain\t4\t2.5000\t0.2500", "Unknown\t1\t2.0000\t0.0000"]


def test_unknown_grouping_raises(records, tmp_path):
    with pytest.raises(ValueError, match="county"):
        counting.run_severity_stats(records, str(tmp_path), ["county"])


@pytest.mark.parametrize(
    ("size", "min_count", "listed"), [(5, 1, 2), (1, 1, 1), (5, 3, 1), (5, 4, 0)]
)
def test_streets_are_written_in_rank_order(records, tmp_path, size, min_count, listed):
    report = counting.run_top_streets(records, str(tmp_path), size, min_count)
    ranking = [
        "1\t8\t3\t2.6667\t0.3333\tMain St|Portside|FL",
        "2\t2\t1\t2.0000\t0.0000\tA|B|Portside|FLA",
    ]
    assert read_output_lines(tmp_path) == ranking[:listed]
    assert report.lines["malformed"] == 2


def test_publishing_fully_overwrites_views(spark, records, warehouse):
    output_dir = warehouse.path("reports")
    for batch in (make_delivery(spark, make_csv_line(state="TX")).records, records):
        counting.run_state_hour_counts(
            batch, f"{output_dir}/{counting.STATE_HOUR_FOLDER}"
        )
        counting.run_severity_stats(batch, output_dir, publishing.PUBLISHED_GROUPINGS)
        counting.run_top_streets(
            batch, f"{output_dir}/{counting.TOP_STREETS_FOLDER}", min_count=1
        )
        publishing.run_publishing(output_dir, warehouse)

    state_hours = warehouse[layouts.STATE_HOURS].read().filter("loaded_at IS NOT NULL")
    assert collect_sorted_rows(state_hours, "state", "hour") == [("FL", 17), ("FLA", 7)]
    streets = collect_sorted_rows(
        warehouse[layouts.TOP_STREETS].read(), "street", "state"
    )
    assert streets == [("A|B", "FLA"), ("Main St", "FL")]
