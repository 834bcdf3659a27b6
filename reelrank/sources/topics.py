"""Message topics, backed by a Kafka cluster or by a directory that emulates one.

Both backends return the columns of ``schemas.MESSAGES_SCHEMA``. Topics are named
``<prefix>.<kind>``, where the kind is ``watch``, ``rate``, ``reco_requests`` or ``reco_responses``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelrank import schemas
from reelrank.sources.tables import (
    FILES_PER_BATCH,
    read_parquet_or_empty,
    stream_parquet,
)

DEFAULT_PREFIX = "vod"


@dataclass(frozen=True)
class Topics(ABC):
    """Interface for reading and writing the topics of one service."""

    spark: SparkSession
    prefix: str = field(default=DEFAULT_PREFIX, kw_only=True)

    def name(self, kind: str) -> str:
        return f"{self.prefix}.{kind}"

    @abstractmethod
    def replay(self, *kinds: str) -> DataFrame:
        """Batch-read all messages from the earliest to the latest offset. No offsets are saved."""

    @abstractmethod
    def stream(self, *kinds: str) -> DataFrame:
        """Stream the topics from the earliest offset, in micro-batches of bounded size."""

    @abstractmethod
    def publish(self, kind: str, messages: DataFrame) -> None:
        """Append the ``payload`` column of ``messages`` to a topic."""


@dataclass(frozen=True)
class FolderTopics(Topics):
    """Topics stored as a Parquet message log."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    def replay(self, *kinds: str) -> DataFrame:
        return self._only(
            read_parquet_or_empty(self.spark, self.path, schemas.MESSAGES_SCHEMA), kinds
        )

    def stream(self, *kinds: str) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, schemas.MESSAGES_SCHEMA, self.files_per_batch
        )
        return self._only(messages, kinds)

    def publish(self, kind: str, messages: DataFrame) -> None:
        """Append messages, one topic partition per write task. Offsets increase but have gaps."""
        next_offset = (
            self.replay(kind).agg(coalesce(F.max("msg_offset") + 1, lit(0))).scalar()
        )
        messages.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (next_offset + monotonically_increasing_id()).alias("msg_offset"),
            current_timestamp().alias("arrived_at"),
            "payload",
        ).write.mode("append").parquet(f"{self.path}/topic={self.name(kind)}")

    def _only(self, messages: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
        return messages.filter(col("topic").isin([self.name(kind) for kind in kinds]))


@dataclass(frozen=True)
class KafkaTopics(Topics):
    """Topics on a Kafka cluster. The session requires the ``spark-sql-kafka-0-10`` package.

    ``client_settings``, such as ``ssl.truststore.location``, are passed through to the Kafka
    client and override the settings derived from the other fields.
    """

    bootstrap_servers: str
    username: str = ""
    password: str = field(default="", repr=False)
    sasl_mechanism: str = "PLAIN"
    client_settings: dict[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int = 10_000_000

    def client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.bootstrap_servers}
        if self.username and self.password:
            settings["security.protocol"] = "SASL_SSL"
            settings["sasl.mechanism"] = self.sasl_mechanism
            settings["sasl.jaas.config"] = self._login()
        settings.update(self.client_settings)
        return {f"kafka.{name}": value for name, value in settings.items()}

    def read_options(self, *kinds: str) -> dict[str, str]:
        subscription = ",".join(self.name(kind) for kind in kinds)
        return {
            **self.client_options(),
            "subscribe": subscription,
            "startingOffsets": "earliest",
        }

    def replay(self, *kinds: str) -> DataFrame:
        return parse_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options(*kinds))
        )

    def stream(self, *kinds: str) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.messages_per_batch
        )
        return parse_kafka_records(
            reader.load(format="kafka", **self.read_options(*kinds))
        )

    def publish(self, kind: str, messages: DataFrame) -> None:
        records = messages.select(col("payload").alias("value"))
        records.write.save(
            format="kafka", topic=self.name(kind), **self.client_options()
        )

    def _login(self) -> str:
        is_scram = self.sasl_mechanism.startswith("SCRAM")
        login_module = (
            "scram.ScramLoginModule" if is_scram else "plain.PlainLoginModule"
        )
        return (
            f"org.apache.kafka.common.security.{login_module} required "
            f"username={_quote_string(self.username)} password={_quote_string(self.password)};"
        )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
        "topic",
    )


def _quote_string(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
