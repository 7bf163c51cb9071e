"""Match submitted sentences with their results as both arrive, however late.

Both streams are kept as one change log.  A micro-batch appends its rows and
then decides anew just the sentences it touches, from everything the log has on
them.  So there is no watermark, no state that grows with the wait, and a row of
any age corrects what was decided without it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexistream.operators.gate import sentences
from lexistream.operators.keyed import latest_by_key
from lexistream.plans.interactions import DEADLINE_MS, match_results
from lexistream.sources.logs import batch_name, write_batch_idempotent
from lexistream.sources.workspace import new_workspace
from lexistream.streaming.jobs import posted_stream, table_stream

_LOG = "id string, ts long, received_at timestamp, post_seq long, arrived_at timestamp"
_MATCHES = "id string, submitted timestamp, status string, result_at timestamp, decided_at timestamp"


def match_batch(batch: DataFrame, name: str, store: str, timeout_ms: int) -> None:
    """Log the rows of a micro-batch and decide the sentences it touches."""
    spark = batch.sparkSession
    write_batch_idempotent(batch, f"{store}/log", name)
    touched = spark.read.schema(_LOG).parquet(f"{store}/log/batch={name}").select("id").distinct()
    log = spark.read.schema(_LOG).parquet(f"{store}/log").join(touched, "id", "left_semi")
    submissions = latest_by_key(log.where("ts is not null"), "id", order=["received_at", "post_seq"], columns=["ts"])
    arrivals = log.where("arrived_at is not null").select(F.col("id").alias("sentence_id"), "arrived_at")
    decided = match_results(submissions, arrivals, timeout_ms).withColumn("decided_at", F.current_timestamp())
    write_batch_idempotent(decided.drop("wait_ms"), f"{store}/matches", name)


def start_matches(
    posted: DataFrame, arrivals: DataFrame, store: str, checkpoint: str, timeout_ms: int = DEADLINE_MS, available_now: bool = True
) -> StreamingQuery:
    """Keep ``store`` up to date from streams of posted events and of result arrivals."""
    submitted = sentences(posted).where("id is not null and ts is not null").select("id", "ts", "received_at", "post_seq")
    arrived = arrivals.select(F.col("sentence_id").alias("id"), "arrived_at")
    both = submitted.unionByName(arrived, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(lambda batch, i: match_batch(batch, batch_name(batch, i), store, timeout_ms))
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def read_matches(spark: SparkSession, store: str, as_of: datetime | None = None, timeout_ms: int = DEADLINE_MS) -> DataFrame:
    """Per submitted sentence, its result within the deadline, or that it timed out.

    While the streams run, pass the time up to which they have been read:
    sentences whose deadline lies later and that have no result yet are left out.
    """
    decided = spark.read.schema(_MATCHES).parquet(f"{store}/matches")
    matches = latest_by_key(decided, "id", order=["decided_at"], columns=["submitted", "status", "result_at"])
    if as_of is None:
        return matches
    passed = F.col("submitted") + F.expr(f"INTERVAL {timeout_ms} MILLISECONDS") < F.lit(as_of)
    return matches.where(passed | (F.col("status") == "matched"))


def match_results_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the submitted sentences with result arrivals within 30 seconds, both read as streams."""
    ws = new_workspace(spark, "match_results_stream")
    arrivals = table_stream(spark, data_dir, "result_arrivals")
    start_matches(posted_stream(spark, data_dir), arrivals, ws, f"{ws}/checkpoint").awaitTermination()
    return read_matches(spark, ws)


# ---------------------------------------------------------------- the same result in SQL (DuckDB), for tests

MATCH_RESULTS_STREAM_SQL = """
WITH sub AS (
  SELECT id, make_timestamp(ts * 1000) AS submitted FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
    FROM posted_events WHERE NOT coalesce(event_type = 'word_check', false) AND id IS NOT NULL AND ts IS NOT NULL)
  WHERE rn = 1),
m AS (
  SELECT s.id, s.submitted, min(make_timestamp(epoch_us(a.arrived_at))) AS result_at
  FROM sub s LEFT JOIN result_arrivals a ON a.sentence_id = s.id
   AND epoch_us(a.arrived_at) BETWEEN epoch_us(s.submitted) AND epoch_us(s.submitted) + 30000000
  GROUP BY ALL)
SELECT id, submitted, CASE WHEN result_at IS NULL THEN 'timed_out' ELSE 'matched' END AS status, result_at FROM m
"""
