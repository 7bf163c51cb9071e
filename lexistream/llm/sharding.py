"""Deal rows to numbered shards by jump consistent hashing of a stable key.

The key and the number of shards alone decide a row's shard: there is no ring
table to keep, and with one more shard only the rows that the new one takes
move (Lamping and Veach, 2014).

Rows without a key share one shard.  Repeated keys share theirs too.  Shards
number their rows without gaps, in the order of the input's partitions; the
numbering works on (shard, input partition) blocks, so neither a large shard
nor a common key gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexistream.llm.tables import load, stored

SHARDS = 40


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key."""
    state, shard, jump = keys.astype(np.uint64), np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = np.minimum((shard[moving] + 1) * step, shards).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type, from 0 to ``shards`` - 1."""

    @F.pandas_udf("int")
    def jump(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(jump_shards(hashes.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard`` (the shard if there were one more).

    Input columns of these names are replaced; all others are kept, whatever their names.
    """
    others = F.struct(*(c for c in rows.columns if c not in ("shard", "slot", "grown_shard")))
    placed = rows.select(others.alias("others"), shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"))
    # Stored, so that the row numbers below stay the same however often they are read.
    placed = stored(placed.withColumn("_row", F.monotonically_increasing_id()), "shards").withColumn("_part", F.shiftright("_row", 33))
    blocks = placed.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row"))
    numbered = placed.join(blocks, ["shard", "_part"]).withColumn("slot", F.col("_before") + place - 1)
    return numbered.select("others.*", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document's size (UTF-8 bytes and a header of 16), text checksum, shard and place in the shard."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )
