"""Kafka topics as the keyed logs, when a broker is available.

The jobs read and write ``(key, value)`` logs; these helpers give the
options that point the same jobs at Kafka topics instead of file folders:
streams subscribe by pattern from the earliest offset and tolerate lost
offsets, bounded scans read earliest to latest.  The Kafka connector is
not bundled here, so these paths are exercised only through their options.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    pattern: str  # a topic name or regular expression, e.g. "^sentences$"

    def stream_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribePattern": self.pattern,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }

    def batch_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribePattern": self.pattern,
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
        }

    def sink_options(self, topic: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": topic}


def _as_log(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Unbounded ``(key, value)`` strings from the matching topics."""
    return _as_log(spark.readStream.format("kafka").options(**topic.stream_options()).load())


def read_topic(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Bounded ``(key, value)`` strings: every retained message."""
    return _as_log(spark.read.format("kafka").options(**topic.batch_options()).load())


def write_topic(df: DataFrame, topic: KafkaTopic, name: str) -> None:
    """Append keyed messages to a topic."""
    df.select("key", "value").write.format("kafka").options(**topic.sink_options(name)).save()


def write_topic_stream(df: DataFrame, topic: KafkaTopic, name: str, checkpoint: str):
    """Stream keyed messages to a topic with a checkpoint."""
    writer = df.select("key", "value").writeStream.format("kafka").options(**topic.sink_options(name))
    return writer.option("checkpointLocation", checkpoint).start()
