"""Keyed, partitioned Parquet tables compatible with any Spark or Hive reader.

Updates use Spark's dynamic partition overwrite, which stages the new files and commits them only
after every task has succeeded. A job can therefore read the partitions it overwrites, and a failed
job leaves them unchanged. Each partition supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, array_contains, broadcast, col, explode, lit
from pyspark.sql.types import StructType

from roadpulse.functions.literals import array_literal
from roadpulse.operators.documents import delete_where
from roadpulse.operators.joins import fits_broadcast, semi_join, anti_join
from roadpulse.operators.key_filter import KeyBloomFilter
from roadpulse.operators.merging import merge_counters_idempotently, keep_stored_values
from roadpulse.scratch import cached
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.files import Location, configure_append_writer

MAX_EXTRA_FILES = 24

# Dummy partition column that lets unpartitioned tables use dynamic partition overwrite too.
_UNPARTITIONED_LABEL = "part"
_LARGE_FILE_BYTES = 2 * 2**20
# Compaction budget: bytes that may be rewritten per small file eliminated.
_REWRITE_BYTES_PER_FILE_SAVED = 4 * 2**20
# Characters that Hive escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Partition column values as strings, outermost first.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class TableLayout:
    """A table's path relative to the warehouse root, and its schema, keys and partitioning.

    ``keys_move`` means a key can change partition, so an upsert must search all partitions.
    Files are sorted by ``sort_by`` so that filters on those columns can skip most Parquet pages.
    """

    folder: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    keys_move: bool = False
    sort_by: tuple[str, ...] = ()


class Table:
    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._levels = layout.partition_by or (_UNPARTITIONED_LABEL,)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._conform(self._scan(self.path)) if self.exists() else self._empty()

    def read_partitions(self, labels: Iterable[str]) -> DataFrame:
        """Read the given top-level partitions without listing the others."""
        return self._read_only({(label,) for label in labels})

    def has_partition(self, label: str) -> bool:
        return self._folder(label).exists()

    def stored_labels(self) -> list[str]:
        """List the values of the first partition column using only directory names."""
        prefix = f"{self._levels[0]}="
        names = Location(self.spark, self.path).children()
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partition(self, label: str) -> Table:
        """Return a top-level partition as a table with the remaining partition columns."""
        first_col, *remaining_cols = self.layout.partition_by
        schema_ddl = StructType(
            [field for field in self.schema if field.name != first_col]
        ).toDDL()
        layout = TableLayout(
            self.layout.folder, schema_ddl, self.layout.keys, tuple(remaining_cols)
        )
        return Table(self.spark, self._folder(label).path, layout)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        old_files = self._files()
        self.replace_partitions(df)
        # Dynamic overwrite leaves stale files in partitions that received no rows.
        if stale_files := old_files and old_files & self._files():
            self.drop_partitions(
                self.partitions_of(self._scan(*map(unquote, stale_files)))
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._write(self._clustered(df))

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, without reading any others."""
        if not partitions:
            return
        self.recover()
        existing_df = self._read_only(partitions)
        old_files = set(existing_df.inputFiles())
        self.replace_partitions(transform(existing_df))
        if stale_files := old_files and old_files & set(
            self._read_only(partitions).inputFiles()
        ):
            self.drop_partitions(
                self.partitions_of(self._scan(*map(unquote, stale_files)))
            )

    def compact(
        self,
        partitions: Iterable[Partition],
        spare_files: int = MAX_EXTRA_FILES,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the given partitions that have over ``spare_files`` excess files for their size.

        The file threshold scales with partition size, so the amortized cost per append stays flat.
        """
        self.rewrite(
            [part for part in partitions if self.is_fragmented(part, spare_files)],
            merge,
        )

    def is_fragmented(
        self, partition: Partition, spare_files: int = MAX_EXTRA_FILES
    ) -> bool:
        file_count, size_bytes = self._folder(*partition).usage()
        return file_count > spare_files + size_bytes // _REWRITE_BYTES_PER_FILE_SAVED

    def size_of(self, partition: Partition) -> int:
        return self._folder(*partition).usage()[1]

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. Not idempotent: a retry writes duplicate rows."""
        configure_append_writer(self._writer(self._clustered(df))).parquet(self.path)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition so that replays are idempotent."""
        if "batch_id" not in self.layout.partition_by:
            raise ValueError(f"{self.layout.folder} is not partitioned by batch_id")
        self.replace_partitions(_with_batch_id(df, batch_id))

    def upsert(self, df: DataFrame, insert_only: Sequence[str] = ()) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique in ``df``.

        Existing rows keep their values in the ``insert_only`` columns. Only partitions that gain
        or lose a row are written, and retrying after an interruption produces the same table.
        """
        self.recover()
        if not self.exists():
            self.replace_partitions(df)
            return
        keys = self.layout.keys
        target_df = self._read_evenly()
        with cached(self._conform(df)) as source_df:
            upsert_partitions, delete_only_partitions = (
                self.partitions_of(source_df),
                set(),
            )
            if not upsert_partitions:
                return
            can_broadcast = fits_broadcast(source_df.select(*keys))
            source_keys_df = (
                broadcast(source_df.select(*keys))
                if can_broadcast
                else source_df.select(*keys)
            )
            bloom_filter = None if can_broadcast else KeyBloomFilter(source_keys_df)
            if self.layout.keys_move:
                candidates_df = (
                    target_df if can_broadcast else bloom_filter.split(target_df)[0]
                )
                delete_only_partitions = (
                    self.partitions_of(semi_join(candidates_df, source_keys_df, keys))
                    - upsert_partitions
                )
            affected_df = self._within(
                target_df, upsert_partitions | delete_only_partitions
            )
            retained_df = anti_join(affected_df, source_keys_df, keys)
            empty_partitions = (
                delete_only_partitions
                and delete_only_partitions
                - self.partitions_of(self._within(retained_df, delete_only_partitions))
            )

            upserts_df = keep_stored_values(affected_df, source_df, keys, insert_only)
            # A broadcast join avoids a shuffle, so existing rows stay clustered by partition.
            if can_broadcast:
                self._write(retained_df.unionByName(self._clustered(upserts_df)))
            else:
                candidates_df, unmatched_df = bloom_filter.split(affected_df)
                shuffled_df = anti_join(
                    candidates_df, source_keys_df, keys
                ).unionByName(upserts_df)
                self._write(unmatched_df.unionByName(self._clustered(shuffled_df)))
        self.drop_partitions(empty_partitions)

    def add_batch(
        self,
        df: DataFrame,
        counter_cols: Sequence[str],
        batch_id: int,
        max_cols: Sequence[str] = (),
    ) -> None:
        """Add a micro-batch's counters to the stored totals exactly once, even on replay."""
        self.recover()
        if not self.exists():
            self.replace_partitions(_with_batch_id(df, batch_id))
            return
        with cached(self._conform(_with_batch_id(df, batch_id))) as batch_df:
            affected_df = self._read_only(self.partitions_of(batch_df))
            self.replace_partitions(
                merge_counters_idempotently(
                    affected_df, batch_df, counter_cols, batch_id, max_cols
                )
            )

    def delete(self, condition: Column) -> None:
        """Delete rows where ``condition`` is true, rewriting only the affected partitions."""
        self.recover()
        existing_df = self.read()
        affected_partitions = self.partitions_of(existing_df.filter(condition))
        retained_df = delete_where(
            self._within(existing_df, affected_partitions), condition
        )
        nonempty_partitions = affected_partitions and self.partitions_of(retained_df)
        if nonempty_partitions:
            self._write(retained_df)
        self.drop_partitions(affected_partitions - nonempty_partitions)

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions with an empty overwrite. A partial spec drops all its subpartitions."""
        if not partitions:
            return
        table_df = self._scan(self.path, partitionOverwriteMode="static")
        for partition in partitions:
            values = dict(zip(self._levels, partition))
            spec = [
                f"{name} = :{name}" if name in values else name for name in self._levels
            ]
            null_exprs = ["NULL"] * (len(table_df.columns) - len(values))
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION ({', '.join(spec)}) "
                f"SELECT {', '.join(null_exprs)} WHERE false",
                values,
                table=table_df,
            )

    def recover(self) -> None:
        """Complete a partition overwrite whose writer was killed mid-commit.

        An interrupted commit can leave one partition missing. Its new rows are still in the
        writer's staging directory, which has a ``_SUCCESS`` marker only if they are complete.
        """
        for success_marker in Location(self.spark, self.path).find(
            ".spark-staging-*/_SUCCESS"
        ):
            staging_path = success_marker.removesuffix("/_SUCCESS")
            published_marker = Location(self.spark, f"{staging_path}/_PUBLISHED")
            if not published_marker.exists():
                self.replace_partitions(
                    Table(self.spark, staging_path, self.layout).read()
                )
                published_marker.write_text("")

    def _read_evenly(self) -> DataFrame:
        """Scan large and small files separately to avoid task skew.

        Spark sizes input splits with an open cost of several megabytes per file. With many tiny
        partitions, splits grow enough that a single task can get every file of a hot partition.
        """
        df = self._scan(self.path)
        is_large = col("_metadata.file_size") >= _LARGE_FILE_BYTES
        return self._conform(df.filter(is_large)).union(
            self._conform(df.filter(~is_large))
        )

    def _write(self, df: DataFrame) -> None:
        writer = self._writer(df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = self._placed(df)
        if self.layout.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self._levels, *self.layout.sort_by
            )
        return output_df.write.partitionBy(*self._levels)

    def _read_only(self, partitions: Iterable[Partition]) -> DataFrame:
        folders = [self._folder(*partition) for partition in partitions]
        existing_paths = [folder.path for folder in folders if folder.exists()]
        return (
            self._conform(self._scan(*existing_paths))
            if existing_paths
            else self._empty()
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and hot ones span several tasks."""
        if df.isLocal():
            return self._conform(df).coalesce(1)
        if self.layout.partition_by:
            return self._conform(df).hint("rebalance", *self.layout.partition_by)
        return self._conform(df)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        partitions_df = self._placed(df).select(*self._levels).distinct()
        return {
            tuple(row)
            for row in partitions_df.select(*self._partition_values()).collect()
        }

    def _within(self, df: DataFrame, partitions: set[Partition]) -> DataFrame:
        partition_array = array_literal(list(partitions), "array<string>")
        in_partitions = array_contains(
            partition_array, array(*self._partition_values())
        )
        return self._placed(df).filter(in_partitions).drop(_UNPARTITIONED_LABEL)

    def _partition_values(self) -> list[Column]:
        return [col(level).cast("string") for level in self._levels]

    def _placed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.layout.partition_by
            else df.withColumn(_UNPARTITIONED_LABEL, lit(0))
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.fieldNames()).to(self.schema)

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **options
        )
        return reader.parquet(*paths)

    def _files(self) -> set[str]:
        return set(self._scan(self.path).inputFiles()) if self.exists() else set()

    def _folder(self, *values: str) -> Location:
        escaped_values = [
            _ESCAPED_CHARS_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            for value in values
        ]
        relative_path = "/".join(
            f"{level}={value}" for level, value in zip(self._levels, escaped_values)
        )
        return Location(self.spark, f"{self.path}/{relative_path}")

    def _empty(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.layout.schema)


def collect_partition_labels(df: DataFrame, *partition_exprs: Column) -> list[str]:
    """Collect the distinct non-null partition labels: one value per partition, not per row."""
    labels_df = df.select(explode(array(*partition_exprs))).distinct().dropna()
    return [str(row[0]) for row in labels_df.collect()]


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))
