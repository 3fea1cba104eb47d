"""A class-weighted decision tree for severity, together with its feature preparation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    inline,
    least,
    lit,
)

from roadpulse.functions.literals import array_literal
from roadpulse.functions.once import once
from roadpulse.functions.severity import SEVERE_THRESHOLD, SEVERITIES
from roadpulse.models.features import FEATURES, FeatureEncoding, nominal
from roadpulse.operators.evaluation import balanced_class_weights
from roadpulse.scratch import cached, create_scratch_folder
from roadpulse.session import repartition_by_row_count, spread

SEED = 11
MAX_BINS = 64
# Spark's tree learners cache about 500 bytes per row and rescan them at every tree level.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 10
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class SeverityModel:
    encoding: FeatureEncoding
    tree: DecisionTreeClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SeverityModel:
        return cls(
            FeatureEncoding.load(spark, f"{path}/encoding.json"),
            DecisionTreeClassificationModel.load(f"{path}/tree"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoding.save(spark, f"{path}/encoding.json")
        self.tree.save(f"{path}/tree")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_severity``, ``p_severe`` and ``risk_score``."""
        probs = col("probability")
        severe_probs = [
            probs[severity - 1]
            for severity in SEVERITIES
            if severity >= SEVERE_THRESHOLD
        ]
        predicted_severity = array_position(probs, array_max(probs)).cast("int")
        return (
            self.tree.transform(self.encoding.with_vector(df))
            .withColumn("probability", once(vector_to_array(probs)))
            .select(
                *df.columns,
                predicted_severity.alias("predicted_severity"),
                least(sum(severe_probs, lit(0.0)), lit(1.0)).alias("p_severe"),
            )
            .withColumn("risk_score", F.round(100 * col("p_severe"), 1))
        )

    def predict_at_depths(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Return each row once per ``max_depth``, with the ``predicted_severity`` at that depth.

        Trees are grown top-down and splits are never revised, so truncating the tree is
        equivalent to training with that maximum depth.
        """
        depth_predictions = [
            [
                {
                    "max_depth": depth,
                    "predicted_severity": path[min(depth, len(path) - 1)],
                }
                for depth in depths
            ]
            for path in self._paths(df.sparkSession)
        ]
        predictions_by_leaf = array_literal(
            depth_predictions, "array<struct<max_depth int, predicted_severity int>>"
        )
        scored_df = self.tree.transform(
            self.encoding.with_vector(df), {self.tree.leafCol: "leaf"}
        )
        return scored_df.select(
            *df.columns, inline(predictions_by_leaf[col("leaf").cast("int")])
        )

    def importances(self) -> list[dict]:
        """Return normalised impurity-based feature importances in descending order."""
        importances = zip(FEATURES, self.tree.featureImportances.toArray().tolist())
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
        return [
            {"feature": name, "importance": importance} for name, importance in ranked
        ]

    def _paths(self, spark: SparkSession) -> Iterator[list[int]]:
        """Yield the predicted severities along each root-to-leaf path, from left to right."""
        # PySpark exposes tree nodes only through the saved model, where parents precede children.
        model_dir = f"{create_scratch_folder(spark, 'model')}/tree"
        self.tree.save(model_dir)
        schema = "id int, prediction double, leftChild int, rightChild int"
        nodes = spark.read.schema(schema).parquet(f"{model_dir}/data").collect()
        parent_paths: dict[int, list[int]] = {0: []}
        for node_id, label, left, right in sorted(nodes):
            path = [*parent_paths.pop(node_id), int(label) + 1]
            if left < 0:
                yield path
            else:
                parent_paths[left] = parent_paths[right] = path


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``severity`` and the ``features`` vector) and the encoding fitted on them."""

    rows: DataFrame
    encoding: FeatureEncoding
    class_weights: dict[int, float]
    weather_is_category: bool

    def fit(self, settings: TreeSettings) -> SeverityModel:
        """Fit a tree, upweighting rare severities so it doesn't just predict the majority class."""
        weights = lit(
            [self.class_weights.get(severity, 0.0) for severity in SEVERITIES]
        )
        label = (col("severity") - 1).cast("double")
        train_df = self.rows.select(
            "features",
            label.alias("label", metadata=nominal(len(SEVERITIES))),
            element_at(weights, col("severity")).alias("weight"),
        )
        classifier = DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=MAX_BINS,
            seed=SEED,
            rawPredictionCol="",
        )
        return SeverityModel(self.encoding, classifier.fit(train_df))


@contextmanager
def training_set(accidents: DataFrame) -> Iterator[TrainingSet]:
    """Encode and cache accidents for one or more fits. The feature columns must already exist."""
    selected_df = spread(accidents, "id").select("id", "severity", *FEATURES)
    with cached(
        repartition_by_row_count(selected_df, ROWS_PER_TASK, "id").drop("id")
    ) as input_df:
        class_stats = balanced_class_weights(input_df).collect()
        if not class_stats:
            raise ValueError("there are no accidents to train on")
        encoding = FeatureEncoding.fit(input_df)
        encoded_df = encoding.with_vector(input_df).select("severity", "features")
        # Spark rejects a categorical feature with more categories than training rows.
        is_categorical = sum(row["accidents"] for row in class_stats) > len(
            encoding.buckets
        )
        weights = {row["severity"]: row["weight"] for row in class_stats}
        with cached(
            encoded_df if is_categorical else encoded_df.withMetadata("features", {})
        ) as encoded_df:
            yield TrainingSet(encoded_df, encoding, weights, is_categorical)
