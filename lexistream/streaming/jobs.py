"""Continuous versions of the collector, the check store and sentence analysis.

The gate and sentence analysis are plain streaming projections, without a
shuffle or state, and write through the file sink, whose commit log makes their
output exactly-once across restarts.  Messages go from log to log: the gate
writes the sentence log, analysis reads it and writes the result log, both
keyed by sentence id.

Keyed stores are maintained with ``foreachBatch``: each micro-batch is a batch
of the store, named after the query and its number, so one that is retried
after a failure replaces its own output.  Readers take the latest version per
key over all batches, so a redelivery of any age counts once.

One stream keeps state, bounded by an event-time watermark: the trailing
debounce of selections (a ``session_window`` aggregation in append mode).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lexistream.functions.text import js_trim
from lexistream.functions.time import event_time, utc_day_of_millis
from lexistream.operators.checks import check_store
from lexistream.operators.envelope import decode, encode
from lexistream.operators.gate import with_outcome
from lexistream.operators.morphology import LexiconTokenizer, analyze_text
from lexistream.operators.stores import RESULTS, read_checks, read_versions, upsert_checks, upsert_results
from lexistream.plans.analysis import tokenizer_for
from lexistream.plans.dashboard import CHECK_STORE_SQL, USER_TOP_WORDS_SQL, user_top_words
from lexistream.plans.ingest import IS_CHECK_SQL, NORMALIZED_SQL, OUTCOME_SQL, ROUTED, read_sink, sink_rows
from lexistream.sources.logs import batch_name, read_log, read_log_stream
from lexistream.sources.tables import POSTED_EVENTS, read_stream_table, table_path
from lexistream.sources.workspace import new_workspace


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


# ---------------------------------------------------------------- the gate


#: Rows of a routed file at most, so that many tasks can share the analysis of what one task has gated.
FILE_ROWS = 50_000


def start_gate(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The collector's routing and gate over a posted-event stream.

    Each row is written once, to the partition of its sink in ``out/routed``;
    the file sink's commit log keeps a restart from losing or repeating one.
    """
    writer = sink_rows(with_outcome(stream)).writeStream.format("parquet").option("path", f"{out}/routed").partitionBy("sink")
    writer = writer.option("maxRecordsPerFile", FILE_ROWS)
    return _run(writer, checkpoint, available_now)


def start_result_store(results: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add a stream of result rows, analyzed or rejected, to the result store."""
    write = lambda batch, i: upsert_results(batch, store, batch_name(batch, i))
    return _run(results.writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------- the check store


def start_check_store(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the checks of each micro-batch to the check store."""
    write = lambda batch, i: upsert_checks(batch, store, batch_name(batch, i))
    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------- sentence analysis

SENTENCE_BODY = T.StructType([POSTED_EVENTS[c] for c in ("id", "text", "url", "ts")])
RESULT_BODY = T.StructType([RESULTS[c] for c in ("id", "text", "url", "ts", "status", "token_count", "tokens")])


def analyze_messages(log: DataFrame, tokenizer: LexiconTokenizer) -> DataFrame:
    """Turn sentence-log messages into result-log messages with the same offset and timestamp.

    Each message is analyzed on its own, so a stream of them has no shuffle and
    no state, and late ones are treated like any other.  A damaged message
    gives a result without a key, a text or tokens, and alters no other.
    """
    sentences = decode(log, SENTENCE_BODY, keep=("offset", "timestamp"))
    analyzed = sentences.withColumns({"status": F.lit("analyzed"), "_t": F.struct(analyze_text(F.col("text"), tokenizer).alias("tokens"))})
    results = analyzed.withColumns({"tokens": F.col("_t.tokens"), "token_count": F.size("_t.tokens").cast("int")})
    return encode(results, "id", RESULT_BODY.names, keep=("offset", "timestamp"))


def start_analysis(log: DataFrame, tokenizer: LexiconTokenizer, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Analyze a stream of sentence-log messages into the result log, exactly once each."""
    return start_file_sink(analyze_messages(log, tokenizer), sink, checkpoint, available_now)


def read_result_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Results of the result log as rows of the result store."""
    log = read_log_stream(spark, path) if streaming else read_log(spark, path)
    results = decode(log, RESULT_BODY, keep=("offset", "timestamp"))
    return results.withColumnsRenamed({"offset": "post_seq", "timestamp": "received_at"})


# ---------------------------------------------------------------- jobs over the posted events


def posted_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posted events' own files as a stream; no job over it depends on their order."""
    return table_stream(spark, data_dir, "posted_events")


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # As a pattern, the path may name one file as well as a folder of files.
    return read_stream_table(spark, table_path(data_dir, f"{{{name}}}"), name)


def run_gate(spark: SparkSession, data_dir: str, ws: str) -> str:
    """Gate the feed into a job's folder; returns the folder of the routed rows."""
    start_gate(posted_stream(spark, data_dir), ws, f"{ws}/gate_checkpoint").awaitTermination()
    return f"{ws}/routed"


def gate_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gate continuously over the posted-event feed and return every routed row."""
    ws = new_workspace(spark, "gate_stream")
    routed = run_gate(spark, data_dir, ws)
    start_result_store(read_sink(spark, routed, "result_store", streaming=True), f"{ws}/results", f"{ws}/results_checkpoint").awaitTermination()
    return spark.read.schema(ROUTED).parquet(routed).select("post_seq", "route", "outcome", "clean_text")


def streamed_check_store(spark: SparkSession, data_dir: str, job: str) -> str:
    ws = new_workspace(spark, job)
    start_check_store(posted_stream(spark, data_dir), f"{ws}/checks", f"{ws}/checkpoint").awaitTermination()
    return f"{ws}/checks"


def check_store_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the check store from the feed and read its current rows."""
    store = read_checks(spark, streamed_check_store(spark, data_dir, "check_store_stream"))
    return store.select("id", "user_id", "lemma", "conjugation", "pos_en", "event_time")


def daily_checks_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct checks per UTC day of event time, from the continuously maintained store."""
    versions = read_versions(spark, streamed_check_store(spark, data_dir, "daily_checks_stream"), POSTED_EVENTS)
    store = check_store(versions.where("ts is not null"), ["ts"])
    return store.groupBy(utc_day_of_millis(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n_checks"))


def user_top_words_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's top 10 lemmas over the continuously maintained check store."""
    return user_top_words(read_checks(spark, streamed_check_store(spark, data_dir, "user_top_words_stream")))


def sentence_analysis_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the feed, analyze the sentence log continuously, and return the results in the result log."""
    ws = new_workspace(spark, "sentence_analysis_stream")
    log = read_sink(spark, run_gate(spark, data_dir, ws), "sentence_log", streaming=True)
    start_analysis(log, tokenizer_for(spark, data_dir), f"{ws}/results", f"{ws}/checkpoint").awaitTermination()
    return read_result_log(spark, f"{ws}/results").select("post_seq", *RESULT_BODY.names)


def sentence_analysis_restart_job(spark: SparkSession, data_dir: str, stop_after_batches: int = 2) -> DataFrame:
    """Stop the analysis stream after a few micro-batches, restart it from its checkpoint, drain it.

    The file sink commits each batch in its metadata log, so the restarted
    query resumes after the last committed batch: nothing is lost or
    written twice.
    """
    ws = new_workspace(spark, "sentence_analysis_restart")
    tok = tokenizer_for(spark, data_dir)
    routed = run_gate(spark, data_dir, ws)
    few = read_sink(spark, routed, "sentence_log", streaming=True, max_files=2)
    first = start_analysis(few, tok, f"{ws}/results", f"{ws}/checkpoint", available_now=False)
    while first.isActive and len(first.recentProgress) < stop_after_batches and first.status["message"] != "Waiting for data to arrive":
        time.sleep(0.2)
    if first.exception() is not None:
        raise first.exception()
    first.stop()
    log = read_sink(spark, routed, "sentence_log", streaming=True)  # all that is left at once, by as many tasks as there are
    start_analysis(log, tok, f"{ws}/results", f"{ws}/checkpoint").awaitTermination()
    return read_result_log(spark, f"{ws}/results").select("post_seq", "id", "status", "token_count")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

GATE_STREAM_SQL = f"""
WITH o AS (SELECT *, {OUTCOME_SQL} AS outcome FROM posted_events)
SELECT post_seq, CASE WHEN {IS_CHECK_SQL} THEN 'check' ELSE 'sentence' END AS route, outcome,
       CASE WHEN outcome IN ('accepted', 'rejected') THEN {NORMALIZED_SQL} END AS clean_text
FROM o
"""

CHECK_STORE_STREAM_SQL = CHECK_STORE_SQL + """
SELECT id, user_id, lemma, conjugation, pos_en, make_timestamp(ts * 1000) AS event_time FROM store
"""

DAILY_CHECKS_STREAM_SQL = """
WITH store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
                 FROM posted_events WHERE event_type = 'word_check' AND id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1)
SELECT CAST(DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS DATE) AS day, count(*) AS n_checks FROM store GROUP BY 1
"""

USER_TOP_WORDS_STREAM_SQL = USER_TOP_WORDS_SQL


# ---------------------------------------------------------------- stateful streams

#: How late a row may arrive: clients deliver up to three days late, and some clocks run ahead.
LATENESS = "7 days"


def debounce_stream(selections: DataFrame, gap_ms: int = 250, delay: str = LATENESS) -> DataFrame:
    """Trailing debounce on a stream: one row per closed burst, state bounded by the watermark.

    A burst is a ``session_window`` of the client's selection changes with a
    ``gap_ms`` gap (changes exactly ``gap_ms`` apart stay together); in
    append mode a burst is emitted once the watermark passes its end.
    """
    rows = selections.withColumn("t", event_time(F.col("ts"))).withWatermark("t", delay)
    bursts = rows.groupBy("client_id", F.session_window("t", f"{gap_ms} milliseconds").alias("w")).agg(
        F.min("ts").alias("burst_start"),
        F.max_by(F.struct("ts", "text", "url", "title"), F.struct("ts", "text")).alias("k"),
    )
    out = bursts.select("client_id", "burst_start", "k.ts", js_trim(F.col("k.text")).alias("text"), "k.url", "k.title")
    return out.where(F.col("text") != "")


def start_file_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's commit log makes it exactly-once."""
    writer = df.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


def await_all_rows(query: StreamingQuery) -> None:
    """Wait for a stream to end; fail if it dropped rows that came later than its watermark allows.

    Spark keeps only the latest progress reports, so they are gathered while the stream runs.
    """
    dropped, ended = {}, False
    while not ended:
        ended = query.awaitTermination(1)
        dropped |= {p["batchId"]: sum(o["numRowsDroppedByWatermark"] for o in p["stateOperators"]) for p in query.recentProgress}
    if sum(dropped.values()):
        raise RuntimeError(f"{sum(dropped.values())} rows arrived too late and were dropped; allow for a longer delay")
