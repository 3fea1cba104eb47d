"""Commands that query the serving layer."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from roadpulse.cli.options import (
    NOW_OPTION,
    WAREHOUSE_OPTION,
    WEATHER_OPTION,
    CommandGroup,
    option,
)
from roadpulse.plans.serving import insights, live, risk
from roadpulse.queries import all_queries
from roadpulse.schemas import RISK_REQUESTS_SCHEMA, WEATHER_READINGS_SCHEMA
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.alerts import newest_alerts
from roadpulse.streaming.hourly_counts import prediction_accuracy
from roadpulse.streaming.state_totals import state_figures

commands = CommandGroup()

INSIGHT_QUERIES = {
    "hotspots": insights.riskiest_hotspots,
    "streets": insights.dangerous_streets,
    "rules": insights.strongest_rules,
    "forecasts": insights.newest_forecasts,
    "weather": insights.weather_risks,
    "hours": insights.hour_heatmap,
    "tests": insights.hypothesis_results,
    "models": insights.model_scores,
    "features": insights.feature_importances,
    "runs": insights.run_history,
    "alerts": newest_alerts,
    "accuracy": prediction_accuracy,
    "states": state_figures,
}


@commands.add(option("list", "what to show", choices=INSIGHT_QUERIES), WAREHOUSE_OPTION)
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard query against the stored views and print the result."""
    return INSIGHT_QUERIES[args.list](Warehouse(spark, args.warehouse))


@commands.add(WAREHOUSE_OPTION, NOW_OPTION)
def live_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the live panel views, which cover the last few minutes."""
    warehouse = Warehouse(spark, args.warehouse)
    live.run_live_panel(warehouse, args.now)
    return warehouse[layouts.LIVE_SNAPSHOT].read()


@commands.add(
    WAREHOUSE_OPTION,
    option("--lat", "latitude", type=float, required=True),
    option("--lng", "longitude", type=float, required=True),
    option("--state", "state whose hourly profile applies"),
    option(
        "--hour",
        "local hour",
        type=int,
        choices=range(24),
        metavar="0..23",
        required=True,
    ),
    option("--radius-km", "reach", choices=risk.RADII_KM, metavar="2..50", default=10),
    option(
        "--reasons", "list the hotspots and the weather behind it", action="store_true"
    ),
    WEATHER_OPTION,
    NOW_OPTION,
)
def risk_at(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the risk score for a given location and hour."""
    request = vars(args) | {
        "request_id": 0,
        "asked_at": args.now,
        "hour_of_day": args.hour,
    }
    requests = create_literal_df(spark, [request], RISK_REQUESTS_SCHEMA)
    warehouse = Warehouse(spark, args.warehouse)
    scored_df = risk.score_requests_from_views(
        requests, _load_weather_readings(spark, args), warehouse, args.reasons
    )
    return scored_df.drop("request_id")


@commands.add(
    WAREHOUSE_OPTION,
    option("--requests", "Parquet risk requests", required=True),
    WEATHER_OPTION,
)
def answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table of risk requests and store the results."""
    requests = spark.read.parquet(args.requests)
    warehouse = Warehouse(spark, args.warehouse)
    return risk.run_risk_answers(
        requests, _load_weather_readings(spark, args), warehouse
    )


@commands.add(
    option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="name"
    ),
    option("--data", "folder of the input tables", required=True),
    option("--output", "new Parquet folder for the result, in place of printing it"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a directory of Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def _load_weather_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.weather:
        return spark.read.schema(WEATHER_READINGS_SCHEMA).parquet(args.weather)
    return create_literal_df(spark, [], WEATHER_READINGS_SCHEMA)
