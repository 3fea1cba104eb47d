"""Batch commands that build tables, views and models from raw input."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from roadpulse.cli.options import INPUT_OPTION, WAREHOUSE_OPTION, CommandGroup, option
from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.severity_model import TreeSettings
from roadpulse.operators.hotspots import MIN_ACCIDENTS
from roadpulse.plans.archive.overview import roll_up, run_monthly_totals
from roadpulse.plans.daily.batch import require_tasks_succeeded, run_daily_batch
from roadpulse.plans.forecast.forecasting import run_forecast
from roadpulse.plans.forecast.series import TEST_DAYS, TOP_CITIES
from roadpulse.plans.hotspots import clusters, grids
from roadpulse.plans.ingest import catalog
from roadpulse.plans.ingest.audits import run_quarantine
from roadpulse.plans.ingest.cleaning import run_cleaning
from roadpulse.plans.ingest.corrections import clean_delivery, run_upsert
from roadpulse.plans.raw_reports import counting, publishing
from roadpulse.plans.reports.changes import run_bulk_update, run_change_log
from roadpulse.plans.rules import mining
from roadpulse.plans.serving import insights
from roadpulse.plans.severity.calibration import run_calibration
from roadpulse.plans.severity.comparison import run_model_comparison
from roadpulse.plans.severity.explanation import explain
from roadpulse.plans.severity.training import run_severity_training
from roadpulse.plans.statistics.hypotheses import run_stats_tests
from roadpulse.sources import layouts
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.warehouse import Warehouse

commands = CommandGroup()

OUTPUT_OPTION = option("--output", "folder for the tab-separated report", required=True)
NO_OVERWRITE_OPTION = option(
    "--no-overwrite",
    "refuse to replace old output",
    dest="overwrite",
    action="store_false",
)
DATABASE_OPTION = option(
    "--database", "SQL database of the tables", default=catalog.DATABASE
)
SAMPLE_FRACTION_OPTION = option(
    "--share", "work on this random share of the archive", default=1.0
)
TREE_OPTION = option("--tree", "Parquet node table of the deployed tree", required=True)
MIN_ACCIDENTS_OPTION = option(
    "--min-accidents", "size of the smallest hotspot", default=MIN_ACCIDENTS
)


@commands.add(INPUT_OPTION, WAREHOUSE_OPTION, DATABASE_OPTION)
def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full daily pipeline on an input batch."""
    task_results = run_daily_batch(
        *_load_batch_and_warehouse(spark, args), args.database
    )
    require_tasks_succeeded(task_results)
    return task_results


@commands.add(INPUT_OPTION, WAREHOUSE_OPTION)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean an input batch and overwrite the archive with it."""
    run_cleaning(*_load_batch_and_warehouse(spark, args))


@commands.add(INPUT_OPTION, WAREHOUSE_OPTION)
def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a batch of new and corrected accidents into the archive."""
    batch, warehouse = _load_batch_and_warehouse(spark, args)
    return run_upsert(clean_delivery(batch), warehouse).groupBy("origin").count()


@commands.add(INPUT_OPTION, WAREHOUSE_OPTION)
def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the records dropped during cleaning, with their rejection reasons."""
    return (
        run_quarantine(*_load_batch_and_warehouse(spark, args))
        .groupBy("reason")
        .count()
    )


@commands.add(INPUT_OPTION, OUTPUT_OPTION, NO_OVERWRITE_OPTION)
def state_hours(spark: SparkSession, args: Namespace) -> None:
    """Count raw accident records by state and hour of day."""
    counting.run_state_hour_counts(
        _read_records(spark, args), args.output, args.overwrite
    )


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    NO_OVERWRITE_OPTION,
    option(
        "--by", "groupings", nargs="+", choices=counting.GROUPINGS, default=["weather"]
    ),
)
def severity_stats(spark: SparkSession, args: Namespace) -> None:
    """Write severity statistics for a raw batch, one directory per grouping."""
    counting.run_severity_stats(
        _read_records(spark, args), args.output, args.by, args.overwrite
    )


@commands.add(
    INPUT_OPTION,
    OUTPUT_OPTION,
    NO_OVERWRITE_OPTION,
    option("--top", "streets to list", default=counting.TOP_STREETS),
    option(
        "--min-count",
        "accidents that a street needs",
        default=counting.MIN_STREET_COUNT,
    ),
)
def top_streets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the streets in a raw batch by total severity."""
    job_args = (args.output, args.top, args.min_count, args.overwrite)
    return counting.run_top_streets(_read_records(spark, args), *job_args).rows


@commands.add(
    option("--reports", "folder that holds the reports", required=True),
    WAREHOUSE_OPTION,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Load the TSV reports into the serving views."""
    publishing.run_publishing(args.reports, Warehouse(spark, args.warehouse))


@commands.add(
    WAREHOUSE_OPTION,
    DATABASE_OPTION,
    option("statement", "SQL to run on them", nargs="?"),
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the accidents and accidents_raw tables in the catalog and query them."""
    catalog.register_tables(Warehouse(spark, args.warehouse), args.database)
    if not args.statement:
        return catalog.count_table_rows(spark, args.database)
    spark.catalog.setCurrentDatabase(args.database)
    return spark.sql(args.statement)


@commands.add(WAREHOUSE_OPTION)
def monthly_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store severity totals per state and month, and roll them up."""
    return roll_up(
        run_monthly_totals(*_load_archive_and_warehouse(spark, args))
    ).orderBy("state", "year")


@commands.add(
    WAREHOUSE_OPTION,
    option("--k", "a fixed number of clusters", type=int),
    option(
        "--candidates",
        "numbers to try",
        nargs="+",
        type=int,
        default=clusters.CANDIDATE_K_VALUES,
    ),
    option(
        "--sweep-share",
        "share of the archive to try them on",
        default=clusters.SWEEP_SAMPLE_FRACTION,
    ),
    MIN_ACCIDENTS_OPTION,
)
def hotspots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster archived accidents into hotspots."""
    accidents, warehouse = _load_archive_and_warehouse(spark, args)
    job_args = (args.k, args.candidates, args.sweep_share, args.min_accidents)
    clusters.run_cluster_hotspots(accidents, warehouse, *job_args)
    return insights.riskiest_hotspots(warehouse)


@commands.add(
    WAREHOUSE_OPTION,
    option("--hexagon-km2", "use hexagons of this area", type=float),
    MIN_ACCIDENTS_OPTION,
)
def grid_hotspots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find hotspots on a fixed grid of squares or hexagons."""
    accidents, warehouse = _load_archive_and_warehouse(spark, args)
    if args.hexagon_km2:
        job_args = (args.hexagon_km2, args.min_accidents)
        hotspots_df = grids.run_hexagon_hotspots(accidents, warehouse, *job_args)
    else:
        hotspots_df = grids.run_grid_hotspots(accidents, warehouse, args.min_accidents)
    return hotspots_df.orderBy("rank")


@commands.add(
    WAREHOUSE_OPTION,
    option("--max-depth", "depth of the tree", default=TreeSettings.max_depth),
    option("--tune", "choose depth and leaf size by validation", action="store_true"),
    SAMPLE_FRACTION_OPTION,
)
def train_severity(spark: SparkSession, args: Namespace) -> None:
    """Train the severity decision tree and make it the current model."""
    run_severity_training(
        *_load_archive_and_warehouse(spark, args), args.max_depth, args.tune, args.share
    )


@commands.add(WAREHOUSE_OPTION)
def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Compare decision tree, random forest and gradient-boosted tree models on held-out accidents."""
    run_model_comparison(*_load_archive_and_warehouse(spark, args))


@commands.add(WAREHOUSE_OPTION, TREE_OPTION)
def calibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a calibration from risk score to severe-accident probability."""
    accidents, warehouse = _load_archive_and_warehouse(spark, args)
    return run_calibration(accidents, _tree(spark, args), warehouse).orderBy(
        "risk_score", "leaf"
    )


@commands.add(
    WAREHOUSE_OPTION,
    TREE_OPTION,
    option("--output", "new Parquet folder", required=True),
)
def explain_scores(spark: SparkSession, args: Namespace) -> None:
    """Write feature contributions to each archived accident's probability of being severe."""
    accidents, _ = _load_archive_and_warehouse(spark, args)
    explain(accidents, _tree(spark, args)).write.parquet(args.output)


@commands.add(
    WAREHOUSE_OPTION,
    option("--cities", "how many of the busiest cities, 0 for all", default=TOP_CITIES),
    option("--test-days", "last days that only test the model", default=TEST_DAYS),
    option(
        "--penalty", "elastic-net penalty; lower it for hundreds of cities", type=float
    ),
)
def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast next-day accident counts per city."""
    accidents, warehouse = _load_archive_and_warehouse(spark, args)
    run_forecast(
        accidents, warehouse, args.cities or None, args.test_days, args.penalty
    )
    return insights.newest_forecasts(warehouse)


@commands.add(
    WAREHOUSE_OPTION,
    option(
        "--min-support",
        "share of all accidents behind a rule",
        default=mining.MIN_SUPPORT,
    ),
    option(
        "--min-confidence",
        "severe share under its conditions",
        default=mining.MIN_CONFIDENCE,
    ),
    SAMPLE_FRACTION_OPTION,
)
def rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mine association rules that link conditions to severe accidents."""
    accidents, warehouse = _load_archive_and_warehouse(spark, args)
    mining.run_severe_rules(
        accidents, warehouse, args.min_support, args.min_confidence, args.share
    )
    return insights.strongest_rules(warehouse)


@commands.add(WAREHOUSE_OPTION)
def stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test weather, night and visibility for association with severity, and publish weather risks."""
    return run_stats_tests(*_load_archive_and_warehouse(spark, args))


@commands.add(
    WAREHOUSE_OPTION,
    option("--snapshot", "Parquet reports that a new store starts from", required=True),
    option("--changes", "Parquet change log", required=True),
)
def apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a change log to the report store."""
    snapshot = spark.read.parquet(args.snapshot)
    changes = spark.read.parquet(args.changes)
    run_change_log(snapshot, changes, Warehouse(spark, args.warehouse))


@commands.add(
    WAREHOUSE_OPTION,
    option("--state", "state whose reports get more vehicles", required=True),
    option("--vehicles", "vehicles to add", default=1),
    option("--min-severity", "milder reports are deleted", type=int, required=True),
)
def bulk_update(spark: SparkSession, args: Namespace) -> None:
    """Update and delete stored reports in bulk."""
    run_bulk_update(
        Warehouse(spark, args.warehouse), args.state, args.vehicles, args.min_severity
    )


def _tree(spark: SparkSession, args: Namespace) -> DeployedTree:
    return DeployedTree.load(spark.read.parquet(args.tree))


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return Delivery.from_csv(spark, args.input).records


def _load_batch_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[Delivery, Warehouse]:
    return Delivery.from_csv(spark, args.input), Warehouse(spark, args.warehouse)


def _load_archive_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse.require(layouts.ARCHIVE), warehouse
