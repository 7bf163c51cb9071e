"""The collector's jobs: routing, normalisation, the language gate and its fan-out.

Sentences and word checks arrive in one feed.  Checks go to the check log
keyed by lemma; sentences are normalised and gated, accepted ones go to the
sentence log keyed by id for analysis, rejected ones go straight to the
result store, and blank ones produce nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.functions.labels import cform_label, conjugation_label, dictionary_url, pos_label
from lexistream.functions.text import has_japanese, normalize_text, source_label
from lexistream.functions.time import millis_of_timestamp, utc_day_of_timestamp
from lexistream.functions.time import event_time
from lexistream.operators.checks import check_store, store_output
from lexistream.operators.envelope import decode, encode
from lexistream.operators.gate import (
    CHECK_TYPE,
    checks,
    gate_sentences,
    latest_gated_sentences,
    route_events,
    sentences,
    with_outcome,
)
from lexistream.operators.keyed import latest_by_key
from lexistream.operators.stores import upsert_results
from lexistream.sources.logs import read_log, write_log
from lexistream.sources.tables import POSTED_EVENTS, read_table
from lexistream.sources.workspace import new_workspace

SENTENCE_LOG_FIELDS = ("id", "text", "url", "title", "ts", "status")
CHECK_LOG_FIELDS = (
    "event_type", "id", "sentence_id", "user_id", "lemma", "surface", "pos", "pos_en",
    "cform", "conjugation", "reading", "url", "ts",
)


def _posted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posted_events")


# ---------------------------------------------------------------- operators


def sentence_envelopes(gated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted sentences as sentence-log messages keyed by id (NULL members omitted)."""
    accepted = gated.where(F.col("status") == "accepted")
    return encode(accepted, "id", SENTENCE_LOG_FIELDS, keep=keep)


def check_envelopes(posted_checks: DataFrame) -> DataFrame:
    """Checks as check-log messages keyed by lemma, with arrival order as offset and timestamp."""
    return encode(posted_checks, "lemma", CHECK_LOG_FIELDS, keep=("post_seq", "received_at")).select(
        "key", "value", F.col("post_seq").alias("offset"), F.col("received_at").alias("timestamp")
    )


CHECK_BODY = T.StructType([T.StructField(f, T.LongType() if f == "ts" else T.StringType()) for f in CHECK_LOG_FIELDS])


def store_from_check_log(log: DataFrame) -> DataFrame:
    """Rebuild the check store from check-log messages alone.

    Messages are decoded against the check body; the latest copy per id is
    the one with the latest log timestamp, then the larger offset.
    """
    decoded = decode(log, CHECK_BODY, keep=("offset", "timestamp"))
    store = latest_by_key(
        decoded.where(F.col("event_type") == CHECK_TYPE),
        "id",
        order=["timestamp", "offset"],
        columns=["sentence_id", "user_id", "lemma", "surface", "pos", "pos_en", "cform", "conjugation", "reading", "url", "ts"],
    )
    return store.withColumn("event_time", event_time(F.col("ts")))


SINKS = ("sentence_log", "check_log", "result_store")
NO_SINK = "none"


def sink_rows(routed: DataFrame) -> DataFrame:
    """Every routed event with its destination and, where it has one, its message.

    ``routed`` carries the raw posted columns plus ``route``, ``outcome``,
    ``clean_text`` and ``reason`` (see ``with_outcome``).  ``sink`` is
    'sentence_log' for accepted sentences (keyed by id), 'check_log' for
    checks (keyed by lemma), 'result_store' for rejected sentences with an
    id, and 'none' for everything else (dropped rows go nowhere).  Written
    partitioned by ``sink``, one table holds both the per-row outcomes and the
    three sinks, so the collector writes its output in a single pass.
    """
    outcome = F.col("outcome")
    rejected = (outcome == "rejected") & F.col("id").isNotNull()
    sink = (
        F.when(outcome == "accepted", "sentence_log")
        .when(outcome == "check", "check_log")
        .when(rejected, "result_store")
        .otherwise(NO_SINK)
    )
    sentence = F.to_json(
        F.struct(
            F.col("id"), F.col("clean_text").alias("text"), F.col("url"), F.col("title"), F.col("ts"),
            F.lit("accepted").alias("status"),
        )
    )
    check = F.to_json(F.struct(*[F.col(c) for c in CHECK_LOG_FIELDS]))
    return routed.select(
        "post_seq", "received_at", "route", "outcome", "id", "clean_text", "reason", "url", "title", "ts",
        sink.alias("sink"),
        F.when(outcome == "check", F.col("lemma")).when(outcome == "accepted", F.col("id")).alias("key"),
        F.when(outcome == "accepted", sentence).when(outcome == "check", check).alias("value"),
    )


def fan_out(routed: DataFrame, path: str) -> None:
    """Write a routed batch, partitioned by sink: outcomes and all three sinks in one pass."""
    sink_rows(routed).write.mode("append").partitionBy("sink").parquet(path)


#: What ``sink_rows`` gives.
ROUTED = T.StructType(
    [
        *(POSTED_EVENTS[c] for c in ("post_seq", "received_at")),
        *(T.StructField(c, T.StringType()) for c in ("route", "outcome")),
        POSTED_EVENTS["id"],
        *(T.StructField(c, T.StringType()) for c in ("clean_text", "reason")),
        *(POSTED_EVENTS[c] for c in ("url", "title", "ts")),
        *(T.StructField(c, T.StringType()) for c in ("sink", "key", "value")),
    ]
)


def read_sink(spark: SparkSession, path: str, sink: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """One sink of a fan-out folder, bounded or as a stream: a keyed log, or the result-store rows."""
    reader = (spark.readStream if streaming else spark.read).schema(ROUTED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(path).where(F.col("sink") == sink)
    if sink == "result_store":
        return rows.select(
            "id", F.col("clean_text").alias("text"), "url", "title", "ts", F.lit("rejected").alias("status"),
            "reason", "received_at", "post_seq",
        )
    return rows.select("key", "value", F.col("post_seq").alias("offset"), F.col("received_at").alias("timestamp"))


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Per-row outcomes of every routed event in a fan-out folder."""
    return spark.read.parquet(path).select("post_seq", "route", "outcome", "id", "clean_text", "reason")


def outcome_counts(posted: DataFrame) -> DataFrame:
    """Rows per UTC day of arrival and gate outcome."""
    return (
        with_outcome(posted)
        .groupBy(utc_day_of_timestamp(F.col("received_at")).alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def redelivery_report(posted: DataFrame) -> DataFrame:
    """Ids delivered more than once per route, and whether all copies agree.

    Copies agree when the smallest and largest payload (every column but the
    transport ones) are equal, NULLs comparing equal; ``min``/``max`` keep
    this a partially aggregated hash aggregate even for a hot id.
    """
    payload = [c for c in POSTED_EVENTS.fieldNames() if c not in ("post_seq", "received_at")]
    body = F.struct(*[F.col(c) for c in payload])
    grouped = (
        route_events(posted.where(F.col("id").isNotNull()))
        .groupBy("route", "id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(body).alias("lo"),
            F.max(body).alias("hi"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return grouped.where(F.col("copies") > 1).select(
        "route", "id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"), "first_received", "last_received"
    )


def arrival_lateness(posted: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Collector lateness (receive time minus client time) per UTC day and route."""
    rows = route_events(posted.where(F.col("ts").isNotNull())).select(
        utc_day_of_timestamp(F.col("received_at")).alias("day"),
        "route",
        (millis_of_timestamp(F.col("received_at")) - F.col("ts")).alias("lateness_ms"),
    )
    return rows.groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("lateness_ms") > late_ms, 1)).alias("n_late"),
        F.count(F.when(F.col("lateness_ms") < 0, 1)).alias("n_ahead"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )


def check_sentence_join(store: DataFrame, latest_sentences: DataFrame) -> DataFrame:
    """Attach each stored check to its sentence's gated text and page.

    The sentence side has one row per id, so the join never multiplies
    checks; a hot sentence id skews only the check side, which adaptive
    execution splits.
    """
    sent = latest_sentences.select(
        F.col("id").alias("s_id"), F.col("text").alias("s_text"), F.col("title").alias("s_title"), F.col("status").alias("s_status")
    )
    joined = store.join(sent, store["sentence_id"] == sent["s_id"], "left")
    return joined.select(
        "id",
        "sentence_id",
        F.coalesce(F.col("s_status"), F.lit("unknown")).alias("sentence_status"),
        F.col("s_text").alias("sentence_text"),
        F.col("s_title").alias("title"),
    )


def display_labels(store: DataFrame) -> DataFrame:
    """Display labels of stored checks: form gloss, part of speech, conjugation, dictionary link."""
    return store.select(
        "id",
        cform_label(F.col("cform")).alias("cform_label"),
        pos_label(F.col("pos"), F.col("pos_en")).alias("pos_label"),
        conjugation_label(F.col("conjugation")).alias("conj_label"),
        dictionary_url(F.col("lemma")).alias("link"),
    )


# ---------------------------------------------------------------- jobs


def route_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each posted event as a check or a sentence."""
    return route_events(_posted(spark, data_dir)).select("post_seq", "event_type", "route")


def normalize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every sentence row with text."""
    rows = sentences(_posted(spark, data_dir)).where(F.col("text").isNotNull())
    return rows.select("post_seq", "text", normalize_text(F.col("text")).alias("clean_text"))


def has_japanese_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Japanese-script flag of every posted text, before any normalisation."""
    rows = _posted(spark, data_dir).where(F.col("text").isNotNull())
    return rows.select("post_seq", has_japanese(F.col("text")).alias("japanese"))


def gate_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language gate over every non-blank sentence row, repeats kept."""
    gated = gate_sentences(sentences(_posted(spark, data_dir)))
    return gated.select("post_seq", "id", "text", "url", "title", "ts", "status", "reason")


def gate_outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posted events per outcome: check, dropped, accepted or rejected."""
    return outcome_counts(_posted(spark, data_dir))


def sentence_log_envelopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sentences encoded as keyed JSON messages for the sentence log."""
    gated = gate_sentences(sentences(_posted(spark, data_dir)))
    return sentence_envelopes(gated, keep=("post_seq",))


def redelivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, with whether the copies agree."""
    return redelivery_report(_posted(spark, data_dir))


def arrival_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events reach the collector, per day and route."""
    return arrival_lateness(_posted(spark, data_dir))


def latest_sentence_per_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current gated sentence per id, with the number of gated versions."""
    latest = latest_gated_sentences(_posted(spark, data_dir), count_as="n_versions")
    return latest.select("id", "text", "url", "title", "ts", "status", "n_versions")


def source_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source label of each submitted sentence: title, else URL, else ''."""
    rows = sentences(_posted(spark, data_dir))
    return rows.select("post_seq", source_label(F.col("title"), F.col("url")).alias("label"))


def ingest_route_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector job: route, normalise and gate every posted event, then fan out.

    The routed feed is written once to the job's workspace, partitioned by
    sink: the sentence log and the check log are two of its partitions, and
    the per-row outcomes are read back from the whole table.  Rejected
    sentences are then added to the result store.
    """
    ws = new_workspace(spark, "ingest_route_gate")
    fan_out(with_outcome(_posted(spark, data_dir)), f"{ws}/routed")
    upsert_results(read_sink(spark, f"{ws}/routed", "result_store"), f"{ws}/results", batch_id=0)
    return read_outcomes(spark, f"{ws}/routed")


def check_sentence_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored check with its sentence's gated text, title and status."""
    posted = _posted(spark, data_dir)
    store = check_store(posted, ["sentence_id"])
    return check_sentence_join(store, latest_gated_sentences(posted))


def check_log_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed to the check log, then recover the check store from that log alone."""
    ws = new_workspace(spark, "check_log_replay")
    write_log(check_envelopes(checks(_posted(spark, data_dir))), f"{ws}/check_log")
    return store_output(store_from_check_log(read_log(spark, f"{ws}/check_log")))


def check_display_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for every stored check."""
    store = check_store(_posted(spark, data_dir), ["lemma", "pos", "pos_en", "cform", "conjugation"])
    return display_labels(store)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

# Runs of ASCII control characters and spaces become one space; spaces are trimmed.
NORMALIZED_SQL = r"trim(regexp_replace(text, '[\x00-\x20\x7F]+', ' ', 'g'), ' ')"
JAPANESE_SQL = r"regexp_matches({x}, '[\x{{3000}}-\x{{9FFF}}]')"
IS_CHECK_SQL = "coalesce(event_type = 'word_check', false)"

ROUTE_EVENTS_SQL = f"""
SELECT post_seq, event_type, CASE WHEN {IS_CHECK_SQL} THEN 'check' ELSE 'sentence' END AS route
FROM posted_events
"""

NORMALIZE_TEXT_SQL = f"""
SELECT post_seq, text, {NORMALIZED_SQL} AS clean_text
FROM posted_events WHERE NOT {IS_CHECK_SQL} AND text IS NOT NULL
"""

HAS_JAPANESE_SQL = f"""
SELECT post_seq, {JAPANESE_SQL.format(x='text')} AS japanese FROM posted_events WHERE text IS NOT NULL
"""

GATED_SQL = f"""
WITH gated AS (
  SELECT *, {NORMALIZED_SQL} AS clean FROM posted_events
  WHERE NOT {IS_CHECK_SQL} AND text IS NOT NULL AND text <> '' AND {NORMALIZED_SQL} <> '')
"""

GATE_SENTENCES_SQL = GATED_SQL + f"""
SELECT post_seq, id, clean AS text, url, title, ts,
       CASE WHEN {JAPANESE_SQL.format(x='clean')} THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN {JAPANESE_SQL.format(x='clean')} THEN NULL ELSE 'no_japanese' END AS reason
FROM gated
"""

OUTCOME_SQL = f"""
CASE WHEN {IS_CHECK_SQL} THEN 'check'
     WHEN text IS NULL OR text = '' OR {NORMALIZED_SQL} = '' THEN 'dropped'
     WHEN {JAPANESE_SQL.format(x=NORMALIZED_SQL)} THEN 'accepted'
     ELSE 'rejected' END
"""

UTC_DAY_SQL = "CAST(make_timestamp(epoch_us({x})) AS DATE)"

GATE_OUTCOME_COUNTS_SQL = f"""
SELECT {UTC_DAY_SQL.format(x='received_at')} AS day, {OUTCOME_SQL} AS outcome, count(*) AS n_rows
FROM posted_events GROUP BY ALL
"""

SENTENCE_LOG_ENVELOPES_SQL = GATED_SQL + f"""
SELECT post_seq, id AS key,
  '{{' || concat_ws(',',
    CASE WHEN id IS NOT NULL THEN '"id":' || to_json(id) END,
    '"text":' || to_json(clean),
    CASE WHEN url IS NOT NULL THEN '"url":' || to_json(url) END,
    CASE WHEN title IS NOT NULL THEN '"title":' || to_json(title) END,
    CASE WHEN ts IS NOT NULL THEN '"ts":' || CAST(ts AS VARCHAR) END,
    '"status":"accepted"') || '}}' AS value
FROM gated WHERE {JAPANESE_SQL.format(x='clean')}
"""

REDELIVERY_REPORT_SQL = f"""
SELECT CASE WHEN {IS_CHECK_SQL} THEN 'check' ELSE 'sentence' END AS route, id, count(*) AS copies,
       count(DISTINCT (event_type, text, url, title, ts, sentence_id, user_id, lemma, surface, reading,
                       pos, pos_en, cform, conjugation)) = 1 AS identical,
       make_timestamp(epoch_us(min(received_at))) AS first_received, make_timestamp(epoch_us(max(received_at))) AS last_received
FROM posted_events WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

ARRIVAL_LATENESS_SQL = f"""
WITH r AS (
  SELECT {UTC_DAY_SQL.format(x='received_at')} AS day,
         CASE WHEN {IS_CHECK_SQL} THEN 'check' ELSE 'sentence' END AS route,
         epoch_us(received_at) // 1000 - ts AS lateness_ms
  FROM posted_events WHERE ts IS NOT NULL)
SELECT day, route, count(*) AS n_rows, count(*) FILTER (WHERE lateness_ms > 3600000) AS n_late,
       count(*) FILTER (WHERE lateness_ms < 0) AS n_ahead, max(lateness_ms) AS max_lateness_ms
FROM r GROUP BY ALL
"""

LATEST_SENTENCE_SQL = GATED_SQL + f"""
, latest AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_versions,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
  FROM gated WHERE id IS NOT NULL)
"""

LATEST_SENTENCE_PER_ID_SQL = LATEST_SENTENCE_SQL + f"""
SELECT id, clean AS text, url, title, ts,
       CASE WHEN {JAPANESE_SQL.format(x='clean')} THEN 'accepted' ELSE 'rejected' END AS status, n_versions
FROM latest WHERE rn = 1
"""

SOURCE_LABELS_SQL = f"""
SELECT post_seq, coalesce(nullif(title, ''), url, '') AS label FROM posted_events WHERE NOT {IS_CHECK_SQL}
"""

INGEST_ROUTE_GATE_SQL = f"""
WITH o AS (SELECT *, {OUTCOME_SQL} AS outcome FROM posted_events)
SELECT post_seq, CASE WHEN {IS_CHECK_SQL} THEN 'check' ELSE 'sentence' END AS route, outcome, id,
       CASE WHEN outcome IN ('accepted', 'rejected') THEN {NORMALIZED_SQL} END AS clean_text,
       CASE WHEN outcome = 'rejected' THEN 'no_japanese' END AS reason
FROM o
"""

_CHECK_STORE_SQL = """
, store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
    FROM posted_events WHERE event_type = 'word_check' AND id IS NOT NULL) WHERE rn = 1)
"""

CHECK_SENTENCE_JOIN_SQL = LATEST_SENTENCE_SQL + _CHECK_STORE_SQL + f"""
SELECT s.id, s.sentence_id,
       CASE WHEN l.id IS NULL THEN 'unknown'
            WHEN {JAPANESE_SQL.format(x='l.clean')} THEN 'accepted' ELSE 'rejected' END AS sentence_status,
       l.clean AS sentence_text, l.title
FROM store s LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON s.sentence_id = l.id
"""

# Glosses of the conjugation forms, in SQL.
CFORM_GLOSS_SQL = """CASE cform
  WHEN '連用形-一般' THEN 'continuative (-masu stem)' WHEN '連用形-促音便' THEN 'continuative (て/た)'
  WHEN '未然形-一般' THEN 'irrealis (negative stem)' WHEN '終止形-一般' THEN 'terminal (dictionary)'
  WHEN '連体形-一般' THEN 'attributive' WHEN '仮定形-一般' THEN 'hypothetical (-ば)'
  WHEN '命令形' THEN 'imperative' WHEN '意志推量形' THEN 'volitional' END"""

CHECK_LOG_REPLAY_SQL = "WITH _ AS (SELECT 1)" + _CHECK_STORE_SQL + """
SELECT id, sentence_id, user_id, lemma, surface, pos, pos_en, cform, conjugation, reading, url,
       make_timestamp(ts * 1000) AS event_time
FROM store
"""

CHECK_DISPLAY_LABELS_SQL = "WITH _ AS (SELECT 1)" + _CHECK_STORE_SQL + f"""
SELECT id,
       CASE WHEN {CFORM_GLOSS_SQL} IS NOT NULL THEN cform || ' (' || {CFORM_GLOSS_SQL} || ')' ELSE cform END AS cform_label,
       CASE WHEN pos_en IS NOT NULL AND pos_en <> '' THEN pos || ' (' || pos_en || ')' ELSE pos END AS pos_label,
       CASE WHEN conjugation = '' THEN 'base form (no conjugation)' ELSE conjugation END AS conj_label,
       'https://jisho.org/search/' || replace(replace(replace(replace(replace(replace(replace(
          url_encode(lemma), '+', '%20'), '%21', '!'), '%27', ''''), '%28', '('), '%29', ')'), '%7E', '~'), '%2A', '*') AS link
FROM store
"""
