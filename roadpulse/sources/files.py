"""Helpers for small metadata files and appends on any Hadoop-compatible file system."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrameWriter, SparkSession


def configure_append_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure an append that commits only its own files.

    Appends to a path normally share one staging directory, so a commit would also publish files
    left by a killed job. A random attempt ID gives each append its own staging directory.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Location:
    """A file or directory, addressed like a path passed to ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def name(self) -> str:
        return self.hadoop_path.getName()

    @property
    def absolute(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other.absolute}/".startswith(f"{self.absolute}/")

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def children(self) -> dict[str, float]:
        """Map each entry name in this directory to its modification time in epoch seconds."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else ()
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this directory."""
        if not self.exists():
            return 0, 0
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        matches = self.file_system.globStatus(self.hadoop_path.suffix(f"/{pattern}"))
        return [match.getPath().toString() for match in matches or ()]

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
