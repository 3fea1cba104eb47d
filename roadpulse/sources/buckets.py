"""Tables that are hash-partitioned by key for efficient point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadpulse.operators.joins import filter_by_batch_keys
from roadpulse.sources.files import Location
from roadpulse.sources.table import Table, collect_partition_labels

MIN_BUCKETS = 16
ROWS_PER_BUCKET = 2_000_000
# An index is rebucketed once its buckets exceed this size.
MAX_BUCKET_BYTES = 512 * 2**20

# Staging partition for new index entries.
_RECENT_PARTITION = ("-1",)


class BucketSpec:
    """A table's bucket count, saved to a metadata file once the table is fully written."""

    def __init__(self, table: Table):
        (self._key,) = table.layout.keys
        self._table = table
        self._note = Location(table.spark, f"{table.path}/_buckets")

    def are_filled(self) -> bool:
        return self._note.exists() and bool(self._note.read_text())

    def fill(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, deriving the bucket count from its row count."""
        num_buckets = max(MIN_BUCKETS, df.count() // ROWS_PER_BUCKET)
        if self._note.exists():
            self._note.write_text("")
        self._table.replace(self.assign(df, num_buckets))
        self._note.write_text(str(num_buckets))

    def assign(self, df: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Add a ``bucket`` column computed from the hash of each row's key."""
        bucket = pmod(
            xxhash64(self._key), lit(num_buckets or int(self._note.read_text()))
        )
        return df.withColumn("bucket", bucket.cast("int"))


class IdIndex:
    """A bucketed index that lets a stream look up IDs without a full scan in every batch.

    Lookups are pruned to the buckets and Parquet pages that may contain the requested IDs. The
    index is append-only and may contain duplicate entries after an interrupted run.
    """

    def __init__(self, table: Table):
        self._table = table
        self.buckets = BucketSpec(table)

    def look_up(self, batch: DataFrame) -> DataFrame:
        """Return all index entries for the IDs in ``batch``, which should be cached."""
        self._table.recover()
        batch_buckets = collect_partition_labels(
            self.buckets.assign(batch), col("bucket")
        )
        entries = self._table.read_partitions([*batch_buckets, *_RECENT_PARTITION])
        return filter_by_batch_keys(entries, batch, "id").drop("bucket")

    def add(self, entries: DataFrame) -> None:
        """Append one file to the staging partition, flushing it to buckets when fragmented or large."""
        table = self._table
        table.append(entries.withColumn("bucket", lit(int(*_RECENT_PARTITION))))
        if (
            table.is_fragmented(_RECENT_PARTITION)
            or table.size_of(_RECENT_PARTITION) > MAX_BUCKET_BYTES
        ):
            staged_entries = self.buckets.assign(
                table.read_partitions(_RECENT_PARTITION)
            )
            table.append(staged_entries)
            table.compact(table.partitions_of(staged_entries))
            table.drop_partitions([_RECENT_PARTITION])
            if table.size_of(("0",)) > MAX_BUCKET_BYTES:
                self.buckets.fill(table.read())
