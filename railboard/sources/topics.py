"""Topic backends for Kafka and for a file-based substitute.

Both accept messages in delivery order, with the columns ``topic``, ``partition_num``,
``message_key`` and ``message_value``. Consumers receive them with ``message_offset`` and
``appended_at`` added.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.sources.files import MICRO_BATCH_BYTES, Folder
from railboard.sources.splits import small_row_group_options, stream_in_small_splits
from railboard.tables import MESSAGE_COLUMNS, to_ddl

_KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "5000000"}


class TopicBackend(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to their topics, preserving row order for each key."""

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        """Stream messages from the given topics, starting at the earliest offset."""


class FileTopicBackend:
    """Topics stored as Parquet logs in one folder. Supports one publisher per topic at a time."""

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        """``options`` are passed to the file stream source, e.g. ``maxBytesPerTrigger``."""
        self._spark = spark
        self._root = Folder(spark, root)
        self._options = {"recursiveFileLookup": "true", **(options or {})}
        if "maxFilesPerTrigger" not in self._options:
            self._options.setdefault("maxBytesPerTrigger", str(MICRO_BATCH_BYTES))
        self._root.make("")

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Offsets follow row order but have gaps, allowing parallel writes."""
        existing = self.read()
        next_offset = F.zeroifnull(F.max("message_offset") + 1)
        first_offset = (
            existing.agg(next_offset).first()[0] if existing.inputFiles() else 0
        )
        log_rows = messages.withColumns(
            {
                "message_offset": F.monotonically_increasing_id() + first_offset,
                "appended_at": F.current_timestamp(),
            }
        ).select(*MESSAGE_COLUMNS, F.col("topic").alias("log"))
        writer = log_rows.write.mode("append").options(**small_row_group_options())
        writer.partitionBy("log").parquet(self._root.path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self._spark.read.schema(to_ddl(MESSAGE_COLUMNS))
        return reader.option("recursiveFileLookup", True).parquet(self._root.path)

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        log_glob = self._root / f"log={{{','.join(topics)}}}"
        return stream_in_small_splits(
            self._spark, log_glob, to_ddl(MESSAGE_COLUMNS), self._options
        )


class KafkaTopicBackend:
    """Topics on a Kafka cluster. Requires the ``spark-sql-kafka`` package and existing topics."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        """``options`` are passed to Spark's Kafka connector, e.g. ``maxOffsetsPerTrigger``."""
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(**self._options).save()

    def subscribe(self, topics: Sequence[str]) -> DataFrame:
        options = {
            "subscribe": ",".join(topics),
            **_KAFKA_READ_OPTIONS,
            **self._options,
        }
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Brokers order records by arrival, so all records for a key must be sent by a single task.
    """
    return (
        messages.withColumn("_serial", F.monotonically_increasing_id())
        .repartition("topic", "message_key")
        .sortWithinPartitions("_serial")
        .select(
            "topic",
            F.col("partition_num").alias("partition"),
            F.col("message_key").cast("binary").alias("key"),
            F.col("message_value").cast("binary").alias("value"),
        )
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_num"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("message_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("message_value"),
    )
