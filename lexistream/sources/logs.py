"""File-backed keyed logs, the stand-in for the message broker's topics.

A log is a folder of Parquet files holding ``(key, value)`` JSON messages.
Batch writers append; streaming writers go through ``foreachBatch`` and write
each micro-batch into its own ``batch=<id>`` folder with overwrite, so a
retried micro-batch replaces its own output instead of duplicating it.  A
Kafka topic can replace any of these folders without changing the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A micro-batch's name: its number in the query that a checkpoint belongs to.

    Batches of a query with another checkpoint never take the same name, and a
    retried one keeps it.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append keyed messages to a log folder.

    Like a broker record, a message may carry an ``offset`` and a
    ``timestamp``; missing ones are written as NULL.
    """
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in (("offset", "long"), ("timestamp", "timestamp"))]
    df.select("key", "value", *cols).write.mode(mode).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan of a log: every retained message."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Unbounded read of a log folder, from the earliest file."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch_idempotent(df: DataFrame, path: str, batch_id: int | str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")
