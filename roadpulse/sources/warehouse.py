"""The root directory for a deployment's tables, views, models and stream checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.scratch import create_scratch_folder
from roadpulse.sources.table import TableLayout, Table


class Warehouse:
    """Provides access to tables as ``warehouse[layout]``; see ``roadpulse.sources.layouts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, deleted on shutdown."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def __getitem__(self, layout: TableLayout) -> Table:
        return Table(self.spark, self.path(layout.folder), layout)

    def require(self, layout: TableLayout) -> DataFrame:
        """Read a table written by an upstream job, raising ``FileNotFoundError`` if missing."""
        if not self[layout].exists():
            raise FileNotFoundError(
                f"{self.path(layout.folder)} has not been written yet"
            )
        return self[layout].read()
