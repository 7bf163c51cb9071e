"""Land a table as a folder of files that a streaming query reads one after another.

Streams whose result doesn't depend on the order of rows read a table's own
files, or a feed of ``land_feed``.  ``land_ordered_feed`` is for watermarks:
file streams take older files first, so it writes ranges of an order column
one after another, each by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def land_feed(df: DataFrame, path: str, n_files: int) -> None:
    """Write ``df`` as ``n_files`` files of about equal size, in no order."""
    df.repartition(n_files).write.parquet(path)


def land_ordered_feed(df: DataFrame, path: str, order_col: str, n_ranges: int = 8) -> None:
    """Write ``df`` to ``path/part=<range>``, earlier ranges of ``order_col`` first.

    The table is dealt to its ranges in one write (to ``path`` with the suffix
    ``_ranges``); each range is then copied to the feed when the one before it
    is complete.
    """
    spark = df.sparkSession
    n_tasks = n_ranges * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // n_ranges)
    part = F.floor(F.spark_partition_id() * F.lit(n_ranges) / F.lit(n_tasks)).cast("int")
    df.repartitionByRange(n_tasks, order_col).withColumn("part", part).write.partitionBy("part").parquet(f"{path}_ranges")
    ranges = spark.read.schema(StructType([*df.schema.fields, StructField("part", IntegerType())])).parquet(f"{path}_ranges")
    for i in range(n_ranges):
        ranges.where(F.col("part") == i).drop("part").write.parquet(f"{path}/part={i:05d}")
