"""Checks per day, kept current by what each batch changes in the check store.

A micro-batch is compared with the stored versions of its own ids only.  A new
id adds one to its day, a newer version on another day moves one between days,
and nothing else counts.  These changes are a table of a few rows a batch, and
a day's count is their sum; the store is never counted again.

The changes are written before the batch reaches the store.  A retried batch
finds them finished and leaves them as they are, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexistream.functions.time import utc_day_of_millis
from lexistream.operators.gate import checks
from lexistream.operators.keyed import latest_by_key
from lexistream.operators.stores import VERSION, read_versions, upsert_checks
from lexistream.sources.feeds import land_feed
from lexistream.sources.files import finished
from lexistream.sources.logs import batch_name, write_batch_idempotent
from lexistream.sources.tables import POSTED_EVENTS, read_stream_table, read_table
from lexistream.sources.workspace import new_workspace
from lexistream.streaming.jobs import DAILY_CHECKS_STREAM_SQL


N_BATCHES = 4


def day_changes(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """By how much each day's count changes when ``arrived`` checks join the ``stored`` ones."""

    def current(rows: DataFrame, name: str) -> DataFrame:
        latest = latest_by_key(rows, "id", order=VERSION, columns=["ts", *VERSION])
        return latest.select("id", F.struct(*VERSION).alias(f"{name}_version"), utc_day_of_millis(F.col("ts")).alias(f"{name}_day"))

    new = current(arrived, "new")
    old = current(stored.join(new.select("id"), "id", "left_semi"), "old")
    newer = new.join(old, "id", "left").where("old_version is null or new_version > old_version")
    moves = F.array(F.struct(F.col("new_day").alias("day"), F.lit(1).alias("change")), F.struct(F.col("old_day").alias("day"), F.lit(-1).alias("change")))
    changes = newer.select(F.explode(moves).alias("m")).where("m.day is not null")
    return changes.groupBy("m.day").agg(F.sum("m.change").alias("change")).where("change != 0")


def count_batch(batch: DataFrame, name: str, out: str) -> None:
    """Bring the counts, then the store, up to date with one batch of posted events."""
    dated = checks(batch).where("id is not null and ts is not null").persist()
    if not finished(batch.sparkSession, f"{out}/changes/batch={name}"):
        write_batch_idempotent(day_changes(dated, read_versions(batch.sparkSession, f"{out}/checks", POSTED_EVENTS)), f"{out}/changes", name)
    upsert_checks(dated, f"{out}/checks", name)
    dated.unpersist()


def start_daily_counts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Apply all available posted events to the check store and the counts in ``out``."""
    writer = stream.writeStream.foreachBatch(lambda batch, i: count_batch(batch, batch_name(batch, i), out))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    changes = spark.read.schema("day date, change long").parquet(f"{out}/changes")
    return changes.groupBy("day").agg(F.sum("change").alias("n_checks")).where("n_checks > 0")


def daily_checks_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct checks per UTC day, after several batches of the feed have changed the counts."""
    ws = new_workspace(spark, "daily_checks_incremental")
    per_batch = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")) // N_BATCHES)
    land_feed(read_table(spark, data_dir, "posted_events"), f"{ws}/feed", N_BATCHES * per_batch)
    stream = read_stream_table(spark, f"{ws}/feed", "posted_events", max_files=per_batch)
    start_daily_counts(stream, ws, f"{ws}/checkpoint").awaitTermination()
    return read_daily_counts(spark, ws)


DAILY_CHECKS_INCREMENTAL_SQL = DAILY_CHECKS_STREAM_SQL
