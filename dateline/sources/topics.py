"""The message topic between the forwarder and the scorer, backed by Kafka or a folder."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.operators.articles import ARTICLE_KEY
from dateline.sources.folders import (
    FILES_PER_TRIGGER,
    Folder,
    file_stream,
    version_name,
)
from dateline.sources.tables import SCHEMAS
from dateline.sources.versioned_table import MicroBatch

MESSAGES_PER_TRIGGER = 10_000_000

_METADATA_FILE = "_topic.json"


class Topic(Protocol):
    """A durable stream of article messages."""

    def next_offset(self, spark: SparkSession) -> int:
        """Return a ``read_id`` above all published ones, if the topic uses them as offsets."""

    def publish(self, messages: DataFrame, last_id: int, batch: MicroBatch) -> None:
        """Publish rows with a ``read_id`` up to ``last_id``, a ``payload`` and its fields."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, with the ``article_messages`` schema."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Each micro-batch is committed exactly once, as a folder version."""

    path: str
    files_per_trigger: int | None = FILES_PER_TRIGGER

    def next_offset(self, spark: SparkSession) -> int:
        return self._note(Folder(spark, self.path))["next_offset"]

    def publish(self, messages: DataFrame, last_id: int, batch: MicroBatch) -> None:
        folder = Folder(messages.sparkSession, self.path)
        metadata = self._note(folder)
        if batch.number <= metadata["last_batches"].get(batch.stream_id, -1):
            return
        metadata = {
            "version": metadata["version"] + 1,
            "next_offset": max(metadata["next_offset"], last_id + 1),
            "last_batches": metadata["last_batches"] | dict([batch]),
        }
        rows = messages.select(
            F.col("read_id").alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            "payload",
        )
        with folder.publish(metadata["version"]) as draft:
            rows.write.parquet(draft.path)
            draft.write_json(_METADATA_FILE, metadata)

    def stream(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).create()
        reader = file_stream(spark, self.files_per_trigger).schema(
            SCHEMAS["article_messages"]
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        Folder(spark, self.path).create()
        reader = spark.read.schema(SCHEMAS["article_messages"])
        return reader.parquet(self.path, recursiveFileLookup=True)

    @staticmethod
    def _note(folder: Folder) -> dict:
        if version := folder.latest_version():
            return folder.read_json(f"{version_name(version)}/{_METADATA_FILE}")
        return {"version": 0, "next_offset": 0, "last_batches": {}}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka`` package.

    Messages are keyed by article, so an article's offsets share a partition and are comparable.
    """

    servers: str
    name: str = "articles"
    messages_per_trigger: int | None = MESSAGES_PER_TRIGGER

    def next_offset(self, spark: SparkSession) -> int:
        return 0

    def publish(self, messages: DataFrame, last_id: int, batch: MicroBatch) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        self.to_records(messages).write.format("kafka").options(**options).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        if self.messages_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_trigger)
        return self.from_records(
            reader.load(subscribe=self.name, startingOffsets="earliest")
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the key/value schema of the Kafka sink."""
        key = F.concat_ws("\t", *ARTICLE_KEY).cast("binary")
        return messages.select(key.alias("key"), F.col("payload").alias("value"))

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the ``article_messages`` schema."""
        return records.selectExpr(
            "offset AS msg_offset", "timestamp AS sent_at", "value AS payload"
        )
