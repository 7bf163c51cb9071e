"""Readers of the corpus tables, and tables that a job writes on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.sources.tables import table_path
from lexistream.sources.workspace import new_workspace

#: Rows that may be sent to every executor; beyond it a join shuffles.
BROADCAST_ROWS = 2_000_000

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_small(left: DataFrame, small: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join a stored table of narrow rows, sending it to all executors only if it has few."""
    return left.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)
