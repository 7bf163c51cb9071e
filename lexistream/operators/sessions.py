"""Gap-based sessions (bursts) per key that stay parallel under a hot key.

A session of a key is a maximal run of its events, in time order, where
consecutive events are at most ``gap_ms`` apart (a gap of exactly
``gap_ms`` stays inside).  A plain window over the key would send every
event of a hot key (a shared anonymous id, a busy client) to one task, so
no window ever sees single events:

1. Events are aggregated per key and time bucket of ``gap_ms``.  Events of one
   bucket always share a session, so its first and last time are all that
   matters, and a hot key is reduced before the shuffle.
2. Buckets are cut into (key, time chunk) groups; an ordered window inside
   each group numbers its local runs.
3. Only the first and the last run of each chunk can touch a neighbouring
   chunk.  Those edge runs - at most two per key and chunk, so bounded by
   the time span rather than the data volume - are ordered per key, and a
   first run joins the previous edge run when the gap to it is small enough.

Every event then gets the start time of its bucket's session, and callers
aggregate by ``(key, session_start)`` with ordinary partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_ms: int,
    chunk_ms: int = 86_400_000,
    out: str = "session_start",
) -> DataFrame:
    """Add ``out``: the epoch-ms start of each row's session.  Rows with NULL ts are dropped."""
    rows = df.where(F.col(ts).isNotNull()).withColumn("_bucket", F.col(ts) - F.pmod(F.col(ts), F.lit(gap_ms)))
    buckets = rows.groupBy(key, "_bucket").agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"))
    buckets = buckets.withColumn("_chunk", F.floor(F.col("_bucket") / F.lit(chunk_ms)))
    local = Window.partitionBy(key, "_chunk").orderBy("_bucket")
    prev = F.lag("_to").over(local)
    buckets = buckets.withColumn("_new", F.when(prev.isNull() | (F.col("_from") - prev > gap_ms), 1).otherwise(0))
    buckets = buckets.withColumn("_run", F.sum("_new").over(local.rowsBetween(Window.unboundedPreceding, 0)))

    runs = buckets.groupBy(key, "_chunk", "_run").agg(F.min("_from").alias("_first"), F.max("_to").alias("_last"))
    runs = runs.withColumn("_runs_in_chunk", F.max("_run").over(Window.partitionBy(key, "_chunk")))
    edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_runs_in_chunk"))

    edges = runs.where(edge)
    by_key = Window.partitionBy(key).orderBy("_first")
    joins_prev = (F.col("_run") == 1) & (F.col("_first") - F.lag("_last").over(by_key) <= gap_ms)
    edges = edges.withColumn("_starts", F.when(joins_prev, F.lit(None)).otherwise(F.col("_first")))
    edges = edges.withColumn(
        out, F.max("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    ).select(key, "_chunk", "_run", out)

    inner = runs.where(~edge).select(key, "_chunk", "_run", F.col("_first").alias(out))
    starts = buckets.join(edges.unionByName(inner), [key, "_chunk", "_run"]).select(key, "_bucket", out)
    return rows.join(starts, [key, "_bucket"]).drop("_bucket")
