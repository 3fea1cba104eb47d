"""Warehouse table definitions: path, schema, key columns and partitioning."""

from dataclasses import replace

from roadpulse import schemas
from roadpulse.sources.table import TableLayout

_TOTALS_SCHEMA = "accidents bigint, severity_sum bigint, severe bigint"
_RATIOS_SCHEMA = "accidents bigint, avg_severity double, severe_ratio double"
_HOTSPOT_SCHEMA = f"""
    {_RATIOS_SCHEMA}, lat double, lng double, radius_km double, risk_index double,
    city string, state string, top_street string
"""
_RULE_SCHEMA = """
    rule string, rank int, accidents bigint, support double, confidence double, lift double,
    antecedent array<string>, consequent array<string>
"""

# Ingested deliveries and the archive built from them.

ARCHIVE = TableLayout(
    "tables/accidents",
    schemas.CURATED_SCHEMA,
    keys=("id",),
    partition_by=("state", "year"),
    keys_move=True,
)
STREAMED_ARCHIVE = TableLayout(
    "tables/streamed_accidents",
    f"{schemas.CURATED_SCHEMA}, line_id bigint",
    keys=("id",),
    partition_by=("state", "year"),
)
STREAMED_IDS = TableLayout(
    "indexes/streamed_ids",
    "id string, line_id bigint, state string, year int, bucket int",
    keys=("id",),
    partition_by=("bucket",),
    sort_by=("id",),
)
ARCHIVED_IDS = TableLayout(
    "indexes/archived_ids",
    "id string, bucket int",
    keys=("id",),
    partition_by=("bucket",),
    sort_by=("id",),
)
REPLAYED_DELIVERIES = TableLayout(
    "landing/replayed_deliveries",
    "fingerprint string, first_id bigint, last_id bigint, is_published boolean",
    keys=("fingerprint",),
)
INGESTED_FILES = TableLayout(
    "landing/ingested_files",
    "path string, length bigint, batch_id bigint",
    keys=("path",),
    partition_by=("batch_id",),
)
QUARANTINE = TableLayout(
    "tables/quarantine",
    "line_id bigint, file_name string, reason string, id string, line string",
    keys=("line_id",),
)
MONTHLY_TOTALS = TableLayout(
    "tables/monthly_totals",
    f"state string, year int, month int, {_TOTALS_SCHEMA}",
    keys=("state", "year", "month"),
)
CLUSTERS = TableLayout(
    "tables/hotspots", f"cluster_id int, k int, {_HOTSPOT_SCHEMA}", keys=("cluster_id",)
)
RULES = TableLayout("tables/severe_rules", _RULE_SCHEMA, keys=("rule",))

# Report documents and their change log.

REPORTS = TableLayout(
    "tables/reports",
    f"{schemas.REPORTS_SCHEMA}, bucket int",
    keys=("report_id",),
    partition_by=("bucket",),
    sort_by=("report_id",),
)
ORIGINAL_REPORTS = replace(REPORTS, folder="tables/original_reports")
REPORT_JOURNAL = TableLayout(
    "tables/report_journal",
    f"{schemas.REPORT_CHANGES_SCHEMA}, bucket int",
    keys=("report_id", "changed_at", "change_id"),
    partition_by=("bucket",),
    sort_by=("report_id",),
)

# Views published by the batch jobs.

STATE_HOURS = TableLayout(
    "views/state_hour",
    "state string, hour int, accidents bigint, loaded_at timestamp_ntz",
    keys=("state", "hour"),
)
SEVERITY_STATS = TableLayout(
    "views/severity_stats",
    f"group_by string, group_key string, {_RATIOS_SCHEMA}, loaded_at timestamp_ntz",
    keys=("group_by", "group_key"),
)
TOP_STREETS = TableLayout(
    "views/top_streets",
    f"""rank int, street string, city string, state string, severity_score bigint, {_RATIOS_SCHEMA},
    loaded_at timestamp_ntz""",
    keys=("rank",),
)
HOTSPOTS = TableLayout(
    "views/hotspots",
    f"{CLUSTERS.schema}, location {schemas.POINT_TYPE}, run_id string",
    keys=("cluster_id",),
)
GRID_HOTSPOTS = TableLayout(
    "views/grid_hotspots",
    f"cell_lat int, cell_lng int, rank int, {_HOTSPOT_SCHEMA}",
    keys=("cell_lat", "cell_lng"),
)
HEXAGON_HOTSPOTS = TableLayout(
    "views/hexagon_hotspots",
    f"""hex_row int, hex_column int, rank int, centre_lat double, centre_lng double,
    area_km2 double, accidents_per_km2 double, {_HOTSPOT_SCHEMA}""",
    keys=("hex_row", "hex_column"),
)
TOP_RULES = TableLayout(
    "views/rules",
    f"{_RULE_SCHEMA}, run_id string, created_at timestamp_ntz",
    keys=("rule",),
)
FORECASTS = TableLayout(
    "views/forecasts",
    """place string, date date, predicted_accidents double, trailing_7d_mean double,
    model string, run_id string, created_at timestamp_ntz""",
    keys=("place", "date"),
    partition_by=("date",),
)
WEATHER_RISK = TableLayout(
    "views/weather_risk",
    """bucket string, n bigint, severe bigint, severe_ratio double, ci_low double, ci_high double,
    relative_risk double, updated_at timestamp_ntz""",
    keys=("bucket",),
)
STATS_TESTS = TableLayout(
    "views/stats_tests",
    """test string, n bigint, statistic double, dof bigint, p_value double, cramers_v double,
    reject_h0 boolean, h0 string, run_id string, created_at timestamp_ntz""",
    keys=("test",),
)
VISIBILITY_MEDIANS = TableLayout(
    "views/visibility_medians",
    "severity int, n bigint, median_visibility_mi double",
    keys=("severity",),
)
OVERALL = TableLayout(
    "views/overall",
    "scope string, accidents bigint, severe_ratio double, updated_at timestamp_ntz",
    keys=("scope",),
)

# Tables maintained by the streaming jobs.

LIVE_EVENTS = TableLayout(
    "live/events",
    f"""message_id bigint, event_id string, event_time timestamp_ntz, lat double, lng double,
    city string, state string, street string, weather string, weather_source string,
    is_night boolean, severity_actual int, predicted_severity int, p_severe double,
    risk_score double, location {schemas.POINT_TYPE}, ingested_at timestamp_ntz,
    ingest_hour string, batch_id bigint""",
    keys=("message_id",),
    partition_by=("ingest_hour", "batch_id"),
)
LIVE_WINDOWS = TableLayout(
    "live/windows",
    """state string, window_start timestamp_ntz, window_end timestamp_ntz, events bigint,
    risk_tenths bigint, max_risk double, high_risk_events bigint, updated_at timestamp_ntz,
    batch_id bigint, window_date date""",
    keys=("state", "window_start"),
    partition_by=("window_date",),
)
UNIQUE_EVENTS = TableLayout(
    "live/unique_events",
    """message_id bigint, arrived_at timestamp_ntz, id string, event_time timestamp_ntz,
    state string, severity_actual int, event_hour string""",
    keys=("message_id",),
    partition_by=("event_hour",),
    sort_by=("event_time",),
)
WEATHER_CALLS = TableLayout(
    "live/weather_calls",
    """message_id bigint, cell_lat bigint, cell_lng bigint, called_at timestamp_ntz,
    events_served bigint, call_date date""",
    keys=("message_id",),
    partition_by=("call_date",),
)
CELL_ARRIVALS = TableLayout(
    "live/cell_arrivals",
    """cell_lat bigint, cell_lng bigint, at bigint, message_id bigint, events bigint,
    arrival_hour string""",
    keys=("message_id",),
    partition_by=("arrival_hour",),
    sort_by=("at",),
)
LIVE_READINGS = TableLayout(
    "live/readings",
    f"{schemas.WEATHER_READINGS_SCHEMA}, batch_id bigint, fetch_hour string",
    partition_by=("fetch_hour",),
    sort_by=("fetched_at",),
)
EVENT_WEATHER = TableLayout(
    "live/event_weather",
    """message_id bigint, event_time timestamp_ntz, reading_id bigint, weather_bucket string,
    temperature_f double, lat double, lng double, own_bucket string, own_temperature_f double,
    is_revision boolean, batch_id bigint, event_hour string""",
    keys=("message_id", "batch_id"),
    partition_by=("event_hour",),
    sort_by=("event_time",),
)
HOTSPOT_HITS = TableLayout(
    "live/hotspot_hits",
    """cell_lat int, cell_lng int, hour_start timestamp_ntz, events bigint, severe_events bigint,
    batch_id bigint, event_date date""",
    keys=("cell_lat", "cell_lng", "hour_start"),
    partition_by=("event_date",),
)
PREDICTION_COUNTS = TableLayout(
    "live/prediction_counts",
    """hour_start timestamp_ntz, weather_source string, events bigint, correct bigint,
    severe bigint, alerts bigint, severe_alerts bigint, batch_id bigint, event_date date""",
    keys=("hour_start", "weather_source"),
    partition_by=("event_date",),
)
LIVE_ACCIDENTS = TableLayout(
    "live/accidents",
    """id string, state string, severity int, arrived_at timestamp_ntz, message_id bigint,
    batch_id bigint, bucket int""",
    keys=("id",),
    partition_by=("bucket",),
    sort_by=("id",),
)
STATE_TOTALS = TableLayout(
    "live/state_totals",
    """state string, batch_accidents bigint, live_accidents bigint, severity_sum bigint,
    severe bigint, batch_id bigint""",
    keys=("state",),
)
LIVE_CLOCK = TableLayout("live/clock", "now timestamp_ntz")

# Serving layer views.

LIVE_SNAPSHOT = TableLayout(
    "views/live_snapshot",
    """as_of timestamp_ntz, events bigint, avg_risk double, high_risk_events bigint,
    active_states bigint""",
)
LIVE_TOP_EVENTS = TableLayout(
    "views/live_top_events",
    """rank int, message_id bigint, city string, state string, street string, weather string,
    predicted_severity int, severity_actual int, risk_score double""",
    keys=("rank",),
)
LIVE_MAP = TableLayout(
    "views/live_map",
    """rank int, message_id bigint, ingested_at timestamp_ntz, lat double, lng double,
    city string, state string, street string, weather string, risk_score double""",
    keys=("rank",),
)
LIVE_STATES = TableLayout(
    "views/live_states",
    "rank int, state string, events bigint, avg_risk double, weighted_avg_risk double",
    keys=("rank",),
)
RISK_ANSWERS = TableLayout(
    "views/risk_answers",
    """request_id bigint, hotspots int, proximity double, weather_bucket string,
    weather_rr double, hour_factor double, score double, level string""",
    keys=("request_id",),
)

# Run tracking and model registry.

RUN_LOG = TableLayout(
    "runs/log",
    """run_id string, job string, kind string, key string, step int, value double, text string,
    logged_at timestamp_ntz""",
    partition_by=("run_id",),
)
MODELS = TableLayout(
    "views/models",
    """name string, path string, run_id string, trained_at timestamp_ntz,
    params map<string, string>, metrics map<string, double>,
    confusion_matrix array<struct<severity int, predicted array<bigint>>>,
    feature_importance array<struct<feature string, importance double>>""",
    keys=("name",),
    partition_by=("name",),
)
CALIBRATION = TableLayout(
    "models/risk_calibration",
    "risk_score double, calibrated_p double",
    keys=("risk_score",),
)
BATCH_RUNS = TableLayout(
    "runs/daily",
    """task string, status string, row_count bigint, attempts int, error string,
    ended_at timestamp_ntz, run_id string""",
    keys=("run_id", "task"),
    partition_by=("run_id",),
)
