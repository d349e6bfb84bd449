"""Kafka source and sink for sensor messages. Requires ``spark-sql-kafka-0-10`` at runtime."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import from_instant


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``sensor_messages`` schema; invalid UTF-8 becomes U+FFFD."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        from_instant(F.col("timestamp")).alias("broker_time"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Serialize messages to Kafka records with UTF-8 encoded keys and values."""
    return messages.select(
        F.encode("msg_key", "UTF-8").alias("key"),
        F.encode("msg_value", "UTF-8").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of sensor messages; ``options`` extend or override the connector settings."""

    servers: str
    name: str = "traffic-raw"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return source options that start new jobs at the latest offsets and tolerate expired ones.

        The rate limit keeps catch-up micro-batches from overloading the cluster after an outage.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": "50000000",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return sink options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame of messages.

        The topic has few partitions and a high-volume sensor causes skew, so each micro-batch is
        split into one offset range per core.
        """
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.read_options(),
        }
        return from_records(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``msg_key`` and ``msg_value`` with at-least-once delivery."""
        to_records(messages).write.save(format="kafka", **self.write_options())
