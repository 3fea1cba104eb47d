"""Hotspot detection using k-means clustering of accident coordinates."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit

from roadpulse.functions.geo import geo_point
from roadpulse.functions.literals import array_literal
from roadpulse.functions.sampling import is_sampled
from roadpulse.operators import kmeans
from roadpulse.operators.hotspots import MIN_ACCIDENTS, describe_hotspots
from roadpulse.plans.hotspots.grids import CELL_KEYS, with_cell
from roadpulse.scratch import cached
from roadpulse.session import run_concurrently, spread
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df, read_dataset
from roadpulse.sources.files import Location
from roadpulse.sources.run_log import Run, logged_run, register_model
from roadpulse.sources.warehouse import Warehouse

MODEL_NAME = "hotspots_kmeans"
CANDIDATE_K_VALUES = (50, 100, 150, 200)
SWEEP_SAMPLE_FRACTION = 0.1
SWEEP_ITERATIONS = 30
ITERATIONS = 40
SEED = 7
LOGGED_HOTSPOTS = 20

_SWEEP_SCHEMA = (
    "k int, sample_rows bigint, cost double, silhouette double, chosen boolean"
)


def sweep_cluster_counts(
    accidents: DataFrame,
    run: Run,
    candidates: Sequence[int] = CANDIDATE_K_VALUES,
    sample_fraction: float = SWEEP_SAMPLE_FRACTION,
) -> list[dict]:
    """Evaluate each candidate k on the same sample, log metrics, and flag the best as ``chosen``.

    The best k has the highest silhouette score, with ties broken by the smallest k.
    """
    sample = accidents.filter(is_sampled("id", sample_fraction, SEED, "sample"))
    with cached(kmeans.to_feature_vectors(sample)) as vectors:
        sample_rows = vectors.count()

        def run_trial(k: int) -> dict:
            model = kmeans.fit(vectors, k, SWEEP_ITERATIONS, SEED)
            cost = model.cost
            silhouette = model.silhouette(vectors)
            run.metrics(step=k, silhouette=silhouette, cost=cost)
            return {
                "k": k,
                "sample_rows": sample_rows,
                "cost": cost,
                "silhouette": silhouette,
            }

        trials = run_concurrently(
            sample.sparkSession, *[partial(run_trial, k) for k in sorted(candidates)]
        )
    best = max(trials, key=lambda result: result["silhouette"])
    return [result | {"chosen": result is best} for result in trials]


def train_centres(accidents: DataFrame, k: int, warehouse: Warehouse, run: Run) -> str:
    """Fit ``k`` centroids on all accidents, save and register the model, and return its path."""
    with cached(
        kmeans.to_feature_vectors(spread(accidents.select("id", "lat", "lng"), "id"))
    ) as vectors:
        model = kmeans.fit(vectors, k, ITERATIONS, SEED)
    path = warehouse.path("models", MODEL_NAME, f"{run.id}.json")
    Location(warehouse.spark, path).write_text(
        json.dumps({"centres": model.centres.tolist()})
    )
    register_model(
        warehouse, run, MODEL_NAME, path, {"k": k}, {"final_cost": model.cost}
    )
    return path


def load_centres(spark: SparkSession, path: str) -> np.ndarray:
    return np.array(json.loads(Location(spark, path).read_text())["centres"]).reshape(
        -1, 2
    )


def run_cluster_hotspots(
    accidents: DataFrame,
    warehouse: Warehouse,
    k: int | None = None,
    candidates: Sequence[int] = CANDIDATE_K_VALUES,
    sweep_sample_fraction: float = SWEEP_SAMPLE_FRACTION,
    min_accidents: int = MIN_ACCIDENTS,
) -> DataFrame:
    """Cluster with ``k``, or the best candidate if unset, and overwrite the hotspot view."""
    table = warehouse[layouts.CLUSTERS]
    with logged_run(warehouse, MODEL_NAME) as run:
        run.params(min_accidents=min_accidents)
        if not k:
            trials = sweep_cluster_counts(
                accidents, run, candidates, sweep_sample_fraction
            )
            k = next(trial["k"] for trial in trials if trial["chosen"])
        centres = load_centres(
            warehouse.spark, train_centres(accidents, k, warehouse, run)
        )
        input_df = accidents.select("lat", "lng", "severity", "city", "state", "street")
        assignments = kmeans.with_cluster(input_df, centres)
        summaries = describe_hotspots(assignments, ["cluster_id"], min_accidents)
        table.replace(summaries.withColumn("k", lit(k)))

        hotspots = table.read()
        extra_cols = {
            "location": geo_point(col("lat"), col("lng")),
            "run_id": lit(run.id),
        }
        _, hotspot_count, top_hotspots = run_concurrently(
            warehouse.spark,
            partial(
                warehouse[layouts.HOTSPOTS].replace, hotspots.withColumns(extra_cols)
            ),
            hotspots.count,
            hotspots.orderBy(desc("risk_index"), "cluster_id")
            .limit(LOGGED_HOTSPOTS)
            .collect,
        )
        run.metrics(hotspots=hotspot_count)
        run.artifact("top_hotspots", [hotspot.asDict() for hotspot in top_hotspots])
    return hotspots


def refine_from_dense_cells(accidents: DataFrame, k: int, iterations: int) -> DataFrame:
    """Run exact k-means, initialized deterministically from the ``k`` densest grid cells."""
    top_cells = (
        with_cell(accidents)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("n"), avg("lat").alias("lat"), avg("lng").alias("lng"))
        .orderBy(desc("n"), *CELL_KEYS)
        .limit(k)
    )
    initial_centres = np.array(
        [(cell["lat"], cell["lng"]) for cell in top_cells.collect()]
    ).reshape(-1, 2)
    with kmeans.packed(accidents) as points:
        centres, counts = points.refine(initial_centres, iterations)
    clusters = [
        {"cluster_id": cluster_id, "lat": lat, "lng": lng, "accidents": count}
        for cluster_id, ((lat, lng), count) in enumerate(
            zip(centres.tolist(), counts.tolist())
        )
    ]
    return create_literal_df(
        accidents.sparkSession,
        clusters,
        "cluster_id int, lat double, lng double, accidents bigint",
    )


def hotspots_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters with at least 30 accidents, selecting k by silhouette score."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return run_cluster_hotspots(accidents, Warehouse.scratch(spark))


def hotspot_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and silhouette score of each candidate k on a 10% sample."""
    with logged_run(Warehouse.scratch(spark), "hotspot_k_sweep") as run:
        return create_literal_df(
            spark,
            sweep_cluster_counts(read_dataset(spark, data_dir, "accidents"), run),
            _SWEEP_SCHEMA,
        )


def hotspot_assignments(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return each accident's cluster assignment and centroid, using the saved model."""
    warehouse = Warehouse.scratch(spark)
    accidents = read_dataset(spark, data_dir, "accidents")
    with logged_run(warehouse, "hotspot_assignments") as run:
        centres = load_centres(spark, train_centres(accidents, k, warehouse, run))
    centre = array_literal(centres.tolist(), "array<double>")[col("cluster_id")]
    assignments = kmeans.with_cluster(accidents.select("id", "lat", "lng"), centres)
    return assignments.withColumns({"centre_lat": centre[0], "centre_lng": centre[1]})


def hotspot_centre_refinement(
    spark: SparkSession, data_dir: str, k: int = 50, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute hotspot centroids with deterministic initialization so daily runs are comparable."""
    return refine_from_dense_cells(
        read_dataset(spark, data_dir, "accidents"), k, iterations
    )
