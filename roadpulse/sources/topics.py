"""Message topics backed by Kafka or by a directory.

Both backends carry rows of ``message_id``, ``arrived_at``, ``message_key`` and ``payload``. The
start position is ``earliest``, ``latest`` or a UTC timestamp in ISO format. It only applies to a
job's first run; later runs resume from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.functions.times import instant_to_utc, wall_time
from roadpulse.schemas import MESSAGES_SCHEMA
from roadpulse.session import default_parallelism
from roadpulse.sources.datasets import create_literal_df, stream_parquet
from roadpulse.sources.files import Location, configure_append_writer

EARLIEST, LATEST = "earliest", "latest"

_MAX_KAFKA_PARTITIONS = 2**16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages, or return an empty DataFrame if none have been published."""
        if not Location(spark, self.path).exists():
            return create_literal_df(spark, [], MESSAGES_SCHEMA)
        return spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)

    def stream(
        self,
        spark: SparkSession,
        start_position: str = EARLIEST,
        bookmark_path: str | None = None,
    ) -> DataFrame:
        """Stream messages. ``bookmark_path`` persists the initial position across restarts."""
        messages_df = stream_parquet(
            spark, self.path, MESSAGES_SCHEMA, self.files_per_batch
        )
        bookmark_file = Location(spark, bookmark_path) if bookmark_path else None
        position = (
            bookmark_file.read_text()
            if bookmark_file and bookmark_file.exists()
            else ""
        )
        if not position:
            position = (
                self._after_newest(spark)
                if start_position == LATEST
                else start_position
            )
            if bookmark_file:
                bookmark_file.write_text(position)
        if position == EARLIEST:
            return messages_df
        return messages_df.filter(
            col("arrived_at") >= wall_time(datetime.fromisoformat(position))
        )

    def publish(self, messages_df: DataFrame) -> None:
        configure_append_writer(messages_df.write).parquet(self.path)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log gives exactly-once output."""
        return messages_df.writeStream.format("parquet").option("path", self.path)

    def _after_newest(self, spark: SparkSession) -> str:
        latest_arrival = self.read(spark).agg(F.max("arrived_at")).first()[0]
        return (
            (latest_arrival + timedelta(microseconds=1)).isoformat()
            if latest_arrival
            else EARLIEST
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires the spark-sql-kafka package.

    Unless ``fail_on_data_loss`` is set, readers skip messages that expired before being consumed.
    """

    servers: str
    name: str
    fail_on_data_loss: bool = False

    def stream(
        self,
        spark: SparkSession,
        start_position: str = LATEST,
        bookmark_path: str | None = None,
    ) -> DataFrame:
        """Stream messages. ``bookmark_path`` is unused: the source persists its initial offsets."""
        # Messages are keyed by state; minPartitions splits a hot state across several tasks.
        reader = spark.readStream.option("minPartitions", default_parallelism(spark))
        return from_kafka(
            reader.load(format="kafka", **self.read_options(start_position))
        )

    def publish(self, messages_df: DataFrame) -> None:
        to_kafka(messages_df).write.save(format="kafka", **self.write_options())

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages_df)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def read_options(self, start_position: str) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if start_position in (EARLIEST, LATEST):
            return options | {"startingOffsets": start_position}
        start_time = datetime.fromisoformat(start_position).replace(tzinfo=timezone.utc)
        return options | {
            "startingTimestamp": str(int(start_time.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": LATEST,
        }

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port/name[?failOnDataLoss]`` as Kafka and anything else as a folder."""
    if address.startswith("kafka://"):
        base_address = address.removesuffix("?failOnDataLoss")
        return KafkaTopic(
            *base_address.removeprefix("kafka://").split("/", 1),
            base_address != address,
        )
    return FolderTopic(address)


def from_kafka(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        instant_to_utc(col("timestamp")).alias("arrived_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )
