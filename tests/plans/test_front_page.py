from roadpulse.plans.serving.front_page import headline_lists, stored_insight_lists
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    "hotspots": """
        SELECT rank, city, state, top_street, accidents, avg_severity, severe_ratio, radius_km,
            risk_index
        FROM {{grid_hotspots}} WHERE rank <= 25
    """,
    "rules": "SELECT rank, rule, support, confidence, lift FROM {{severe_rules}} WHERE rank <= 15",
    "forecasts": """
        SELECT row_number() OVER (ORDER BY place) AS rank, place, date,
            round(mean7, 1) AS trailing_7d_mean
        FROM {{daily_lag_features}} WHERE accidents IS NULL
    """,
}


def test_lists_contain_only_top_rows_of_each_view(spark, sample_dir):
    rows_by_list = {name: [] for name in REFERENCE_SQL}
    for row in stored_insight_lists(spark, sample_dir).toArrow().to_pylist():
        rows_by_list[row.pop("list_name")].append(row)
    assert all(row.pop("predicted_accidents") >= 0 for row in rows_by_list["forecasts"])
    for name, rows in rows_by_list.items():
        expected = run_sql(sample_dir, REFERENCE_SQL[name]).to_pylist()
        assert_same_rows(rows, [dict.fromkeys(rows[0]) | row for row in expected])


def test_unpublished_views_produce_empty_lists(warehouse):
    assert headline_lists(warehouse).collect() == []
