"""Tests for the physical plan properties that queries need to scale to large datasets."""

import contextlib
import io
import re

import pytest

from roadpulse.plans.archive.overview import city_leaders, yearly_counts
from roadpulse.plans.ingest.cleaning import clean
from roadpulse.plans.ingest.corrections import store_archive
from roadpulse.plans.replay.events import to_events
from roadpulse.plans.reports.search import nearest_reports
from roadpulse.plans.serving.live import live_snapshot
from roadpulse.plans.serving.risk import request_weather, risk_check
from roadpulse.plans.severity.scoring import load_deployed_tree, score_accidents
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.delivery import Delivery
from roadpulse.streaming.event_store import score_messages, to_event_store_rows

# The JVM interprets methods above this size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


def get_query_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_ranking_prunes_columns_and_avoids_global_sort(spark, awkward_dir):
    plan = get_query_plan(city_leaders(spark, awkward_dir))
    assert "ReadSchema: struct<severity:int,city:string,state:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_state_filter_prunes_partitions(spark, awkward_dir, warehouse):
    archive_df = store_archive(
        read_dataset(spark, awkward_dir, "accidents"), warehouse
    ).read()
    assert re.search(
        r"PartitionFilters: .*state#\d+ = FL",
        get_query_plan(yearly_counts(archive_df, "FL")),
    )


def test_cleaning_parses_once_and_partially_deduplicates_before_shuffle(
    spark, awkward_dir
):
    plan = get_query_plan(clean(Delivery.from_data_folder(spark, awkward_dir).records))
    assert plan.count("array_join(") == 1
    assert "row_number(), 1, Partial" in plan


def test_live_panel_pushes_down_arrival_time_filter(spark, awkward_dir):
    plan = get_query_plan(live_snapshot(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(arrived_at", plan)
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    ("query", "fixed_size_sides"),
    [(nearest_reports, 0), (request_weather, 0), (risk_check, 1)],
)
def test_spatial_and_temporal_joins_avoid_cross_joins_and_unbounded_broadcasts(
    spark, awkward_dir, configure, query, fixed_size_sides
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(query(spark, awkward_dir), "simple")
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    # Hot-key lists are excluded from the count because they are capped before being broadcast.
    broadcast_sources = re.findall(
        r"BroadcastExchange.*\n(?:.*- (?:Project|Filter).*\n)*(.*)", plan
    )
    assert (
        sum("TakeOrdered" not in source for source in broadcast_sources)
        == fixed_size_sides
    )


def test_codegen_methods_stay_within_jit_limit(spark, sample_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    records = Delivery.from_data_folder(spark, sample_dir).records
    messages = read_dataset(spark, sample_dir, "live_messages")
    scored_df = to_event_store_rows(
        score_messages(messages, load_deployed_tree(spark, sample_dir))
    )
    for df in (
        clean(records),
        to_events(records),
        scored_df,
        score_accidents(spark, sample_dir),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) <= JIT_METHOD_LIMIT_BYTES
