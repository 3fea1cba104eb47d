"""A source-independent representation of a delivery of accident CSV lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import spread
from roadpulse.sources.accident_csv import read_csv_lines, split_lines, write_csv_lines
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.files import Location
from roadpulse.sources.warehouse import Warehouse

RAW_FOLDER = "landing/csv"


@dataclass(frozen=True)
class Delivery:
    """The raw ``lines`` read from ``source`` and the ``records`` parsed from them."""

    source: str
    lines: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, source: str = "") -> Delivery:
        return cls(source, lines, split_lines(lines))

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str) -> Delivery:
        return cls.of(read_csv_lines(spark, path), path)

    @classmethod
    def from_data_folder(cls, spark: SparkSession, data_dir: str) -> Delivery:
        lines = read_dataset(spark, data_dir, "accident_lines")
        return cls(data_dir, lines, split_lines(spread(lines, "line_id")))

    def land(self, warehouse: Warehouse) -> None:
        """Write the delivery as CSV to the warehouse landing zone, overwriting the previous one."""
        landing_dir = Location(warehouse.spark, warehouse.path(RAW_FOLDER))
        if self.source and landing_dir.holds(Location(warehouse.spark, self.source)):
            raise ValueError(
                f"landing would overwrite its own input in {landing_dir.path}"
            )
        write_csv_lines(self.lines, landing_dir.path)
