"""Gap-filled daily count time series with lag and rolling features.

Windows run over one row per place and calendar day, regardless of event volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    dayofweek,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    month,
    row_number,
    sequence,
    try_divide,
    when,
)

from roadpulse.functions.times import WEEKEND_DAYS
from roadpulse.scratch import checkpoint
from roadpulse.session import by_key

LAGS = (1, 7)
ROLLING_MEAN_WINDOWS = (7, 28)


def build_daily_series(
    events: DataFrame, max_places: int | None = None
) -> tuple[DataFrame, date | None]:
    """Count events by ``place`` and ``date``, and return the series and its last observed date.

    If ``max_places`` is set, only that many top places by count are kept. Each series runs from its
    own first date to the day after the last observed date across all series. ``accidents`` is 0
    for missing dates and null on the final, unobserved day.
    """
    counts = events.groupBy("place", "date").agg(count("*").alias("n"))
    if max_places is not None:
        top_places = (
            counts.groupBy("place")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "place")
            .limit(max_places)
        )
        counts = counts.join(top_places, "place", "left_semi")
    counts = checkpoint(counts)
    max_date = counts.agg(F.max("date")).first()[0]

    max_date_lit = lit(max_date).cast("date")
    day = col("day")
    next_observed = lead("date").over(Window.partitionBy("place").orderBy("date"))
    series = (
        by_key(counts, "place")
        .withColumn(
            "until", coalesce(date_sub(next_observed, 1), date_add(max_date_lit, 1))
        )
        .withColumn("day", explode(sequence("date", "until")))
        .select(
            "place",
            day.alias("date"),
            when(day == col("date"), col("n"))
            .when(day <= max_date_lit, 0)
            .alias("accidents"),
        )
    )
    return series, max_date


def with_lag_features(series: DataFrame) -> DataFrame:
    """Add lag, rolling mean and calendar features, dropping rows that lack the longest lag.

    Features exclude the current day's count to avoid target leakage. Rolling means use the
    available history when it is shorter than the window.
    """
    place_window = Window.partitionBy("place").orderBy("date")
    prior_sum = col("_earlier")
    prior_days = col("_age")
    # Subtract two cumulative sums, since a sliding window frame recomputes the sum for every row.
    rolling_means = {
        f"mean{days}": try_divide(
            prior_sum - coalesce(lag(prior_sum, days).over(place_window), lit(0)),
            least(prior_days, lit(days)),
        )
        for days in ROLLING_MEAN_WINDOWS
    }
    weekday = dayofweek("date")
    return (
        series.withColumns(
            {
                "_earlier": F.sum("accidents").over(
                    place_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "_age": row_number().over(place_window) - 1,
                **{
                    f"lag{days}": lag("accidents", days).over(place_window)
                    for days in LAGS
                },
            }
        )
        .withColumns(rolling_means)
        .filter(prior_days >= max(LAGS))
        .withColumns(
            {
                "day_of_week": weekday,
                "month": month("date"),
                "is_weekend": weekday.isin(*WEEKEND_DAYS).cast("int"),
            }
        )
        .drop("_earlier", "_age")
    )
