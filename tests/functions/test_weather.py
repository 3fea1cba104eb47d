from pyspark.sql.functions import col

from roadpulse.functions.weather import (
    BUCKETS,
    classify_keywords,
    code_bucket,
    weather_cell,
    with_weather_bucket,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_conditions_map_to_first_bucket_with_matching_keyword(spark):
    expected = {
        "Rain and Distant Thunder": "Thunderstorm",
        "heavy t-storm": "Thunderstorm",
        "Freezing Drizzle": "Snow",
        "Police Notice": "Snow",
        "Cloudy, Showers": "Rain",
        " HAZE ": "Fog",
        "Overcast": "Cloudy",
        "Fair / Windy": "Clear",
        "Ráin": "Other",
        "": "Unknown",
        "\t ": "Unknown",
        None: "Unknown",
    }
    conditions_df = make_df(spark, "weather_condition string", zip(expected))
    assert dict(with_weather_bucket(conditions_df).collect()) == expected


def test_classify_keywords_accepts_custom_rules(spark):
    rules = {"bridge": ["span", "bridge"], "road": ["rd"]}
    texts_df = make_df(
        spark, "text string", [("bridge rd",), ("mill rd",), ("quay",), (" ",)]
    )
    labels_df = texts_df.select(
        classify_keywords(col("text"), rules, blank="-", other="?")
    )
    assert [label for (label,) in labels_df.collect()] == ["bridge", "road", "?", "-"]


def test_every_weather_code_has_a_bucket(spark):
    codes_df = make_df(spark, "code int", zip([None, *range(-1, 101)]))
    actual = dict(codes_df.select("code", code_bucket(col("code"))).collect())
    assert set(actual.values()) == set(BUCKETS)
    boundary_cases = {
        1: "Clear",
        2: "Cloudy",
        46: "Other",
        48: "Fog",
        55: "Rain",
        56: "Snow",
    }
    boundary_cases |= {
        82: "Rain",
        85: "Snow",
        99: "Thunderstorm",
        100: "Other",
        None: "Unknown",
    }
    assert {code: actual[code] for code in boundary_cases} == boundary_cases


def test_weather_cell_rounds_half_to_even(spark):
    points_df = make_df(
        spark, "lat double, lng double", [(0.125, -0.375), (0.626, None)]
    )
    cells = collect_sorted_rows(
        points_df.withColumns(weather_cell()), "cell_lat", "cell_lng"
    )
    assert cells == [(0, -2), (3, None)]
