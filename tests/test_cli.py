"""End-to-end tests that run the CLI commands on real CSV files."""

import pytest

from roadpulse.cli import main
from roadpulse.cli.serving import INSIGHT_QUERIES
from roadpulse.sources import layouts
from roadpulse.sources.warehouse import Warehouse
from tests.builders import make_csv_line, write_csv
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows


def run(command, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([command, *args, *flags])


@pytest.fixture(scope="module")
def delivery(awkward_dir, tmp_path_factory):
    lines = fetch_sql_rows(
        awkward_dir, "SELECT line FROM accident_lines ORDER BY line_id"
    )
    input_dir = tmp_path_factory.mktemp("delivery")
    write_csv(input_dir / "1.csv", [line for (line,) in lines[:500]])
    write_csv(input_dir / "2.csv", [line for (line,) in lines[500:]])
    return input_dir


@pytest.fixture(scope="module")
def warehouse(spark, delivery, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    run("daily", input=delivery, warehouse=root)
    yield Warehouse(spark, str(root))
    spark.catalog.setCurrentDatabase("default")


def test_daily_run_archive_matches_reference_sql(warehouse, awkward_dir):
    assert_matches_sql(warehouse[layouts.ARCHIVE].read(), "ingest_clean", awkward_dir)


def test_insight_queries_return_top_ranked_rows(warehouse):
    clusters_by_risk = collect_sorted_rows(
        warehouse[layouts.HOTSPOTS].read().selectExpr("-risk_index", "cluster_id")
    )
    top_hotspots = collect_sorted_rows(
        INSIGHT_QUERIES["hotspots"](warehouse), "rank", "cluster_id"
    )
    assert (
        top_hotspots
        == [
            (rank, cluster)
            for rank, (_, cluster) in enumerate(clusters_by_risk[:25], 1)
        ]
        != []
    )
    rules = collect_sorted_rows(warehouse[layouts.RULES].read(), "rank", "rule")
    assert (
        collect_sorted_rows(INSIGHT_QUERIES["rules"](warehouse), "rank", "rule")
        == rules[:15]
        != []
    )


def test_sql_command_can_query_clean_and_raw_tables(warehouse, capsys):
    statement = "SELECT max(a.id) FROM accidents a JOIN accidents_raw USING (id) WHERE id = 'A-7'"
    run("sql", statement, warehouse=warehouse.root)
    assert "A-7" in capsys.readouterr().out


def test_reports_can_be_written_and_published_with_separate_commands(
    spark, delivery, tmp_path
):
    run("state-hours", input=delivery, output=tmp_path / "state_hour")
    run(
        "severity-stats",
        "--by",
        "weather",
        "state",
        "hour",
        input=delivery,
        output=tmp_path,
    )
    run(
        "top-streets",
        input=delivery,
        output=tmp_path / "top_streets",
        top=2,
        min_count=1,
    )
    run("publish", reports=tmp_path, warehouse=tmp_path)
    published_df = Warehouse(spark, str(tmp_path)).require(layouts.TOP_STREETS)
    assert collect_sorted_rows(published_df, "rank") == [(1,), (2,)]


def test_upsert_merges_correction_into_cleaned_archive(spark, tmp_path):
    run(
        "clean",
        input=write_csv(tmp_path / "first.csv", [make_csv_line()]),
        warehouse=tmp_path,
    )
    run(
        "upsert",
        input=write_csv(tmp_path / "fix.csv", [make_csv_line(state="GA")]),
        warehouse=tmp_path,
    )
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path))[layouts.ARCHIVE].read(), "state"
    ) == [("GA",)]


@pytest.mark.parametrize(
    ("command", "key", "value"),
    [
        ("hotspots", "k", 3),
        ("train-severity", "max_depth", 2),
        ("forecast", "cities", 2),
    ],
)
def test_cli_options_are_recorded_as_model_params(warehouse, command, key, value):
    run(command, warehouse=warehouse.root, **{key: value})
    models = warehouse[layouts.MODELS].read()
    assert models.filter(models["params"][key] == str(value)).count() == 1


def test_replayed_events_are_scored_and_served(
    warehouse, delivery, awkward_dir, tmp_path, capsys
):
    common_options = {"warehouse": warehouse.root}
    run("replay", input=delivery, topic=tmp_path, limit=40)
    run(
        "score-live",
        topic=tmp_path,
        trigger="once",
        start="earliest",
        threshold=0,
        **common_options,
    )
    run("live-panel", **common_options)
    assert collect_sorted_rows(warehouse[layouts.LIVE_SNAPSHOT].read(), "events") == [
        (40,)
    ]

    capsys.readouterr()
    weather_path = f"{awkward_dir}/weather_readings.parquet"
    run(
        "risk-at",
        lat=25.77,
        lng=-80.2,
        state="fl",
        hour=17,
        weather=weather_path,
        **common_options,
    )
    assert "Unknown" in capsys.readouterr().out
    run(
        "risk-at",
        "--reasons",
        lat=25.77,
        lng=-80.2,
        hour=17,
        radius_km=50,
        **common_options,
    )
    assert "top_street" in capsys.readouterr().out
    for name, query_fn in INSIGHT_QUERIES.items():
        run("show", name, **common_options)
        header, *rows = [
            line for line in capsys.readouterr().out.split("\n") if line[:1] == "|"
        ]
        assert (
            header.replace(" ", "").strip("|").split("|") == query_fn(warehouse).columns
        )
        assert bool(rows) == (name not in ("accuracy", "states")), name

    run("expire", now="2999-01-01", **common_options)
    assert warehouse[layouts.LIVE_EVENTS].read().isEmpty()


def test_named_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    run("query", "city_leaders", data=awkward_dir, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "city_leaders", awkward_dir
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_error_includes_table_path(tmp_path):
    with pytest.raises(FileNotFoundError, match="tables/accidents"):
        run("stats", warehouse=tmp_path)
