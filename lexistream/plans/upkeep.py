"""Upkeep of the stores: compaction, a new dictionary, lost sentences, and erasing a learner.

No job here changes a table or a store's older files.  What replaces them is
written beside them, and the old files are left to expire.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.operators.checks import check_store, store_output
from lexistream.operators.gate import gate_sentences, latest_gated_sentences, sentences
from lexistream.operators.morphology import LexiconTokenizer, analyze_text
from lexistream.operators.stores import RESULTS, VERSION, compact, current_versions, digest, upsert_checks, upsert_results
from lexistream.plans.analysis import result_rows, tokenizer_for
from lexistream.plans.dashboard import CHECK_STORE_SQL
from lexistream.plans.ingest import LATEST_SENTENCE_SQL, sentence_envelopes
from lexistream.plans.recommendations import erase_from_model, retrain
from lexistream.sources.logs import read_log, write_log
from lexistream.sources.tables import POSTED_EVENTS, read_table
from lexistream.sources.workspace import new_workspace

# ---------------------------------------------------------------- compaction

COMPACTED_UP_TO = datetime(2026, 4, 1, tzinfo=timezone.utc)


def compact_stores_job(spark: SparkSession, data_dir: str, up_to: datetime = COMPACTED_UP_TO) -> DataFrame:
    """Compact the check and result stores, add later batches, and tell where each current row comes from."""
    ws, posted = new_workspace(spark, "compact_stores"), read_table(spark, data_dir, "posted_events")
    tokenizer, stores = tokenizer_for(spark, data_dir), {"checks": POSTED_EVENTS, "results": RESULTS}

    def add(rows: DataFrame, batch: str) -> None:
        upsert_checks(rows, f"{ws}/checks", batch)
        gated = gate_sentences(sentences(rows).where("id is not null"))
        upsert_results(result_rows(gated, tokenizer, keep=VERSION), f"{ws}/results", batch)

    add(posted.where(F.col("received_at") < F.lit(up_to)), "earlier")
    for name, schema in stores.items():
        compact(spark, f"{ws}/{name}", schema)
    add(posted.where(F.col("received_at") >= F.lit(up_to)), "later")
    checks, results = (
        current_versions(spark, f"{ws}/{name}", schema).select(F.lit(name).alias("store"), "id", "post_seq", "from_snapshot")
        for name, schema in stores.items()
    )
    return checks.union(results)


# ---------------------------------------------------------------- a new dictionary


def changed_results(spark: SparkSession, store_path: str, tokenizer: LexiconTokenizer) -> DataFrame:
    """The stored results whose tokens ``tokenizer`` changes, with the new tokens and the earlier number of tokens.

    Stored token lists are compared by digest, since they are far larger than
    their sentences and only the new ones are needed.
    """
    stored = current_versions(spark, store_path, RESULTS, digests=["tokens"]).where("status = 'analyzed'")
    # As the list's only element the new tokens are computed once, for the comparison and for the result.
    again = F.filter(F.array(analyze_text(F.col("text"), tokenizer)), lambda tokens: ~digest(tokens).eqNullSafe(F.col("tokens")))
    changed = stored.select("*", F.explode(again).alias("new_tokens")).withColumnsRenamed({"token_count": "old_token_count", "tokens": "old_tokens"})
    changed = changed.withColumnsRenamed({"new_tokens": "tokens"}).withColumns(
        {"token_count": F.size("tokens").cast("int"), "revision": F.coalesce("revision", F.lit(0)) + 1}
    )
    return changed.select(*RESULTS.names, "old_token_count")


def reanalyze(spark: SparkSession, store_path: str, tokenizer: LexiconTokenizer, changes_path: str) -> DataFrame:
    """Analyze all stored sentences again and replace the results whose tokens change.

    The changed results are written to ``changes_path``, with their earlier
    number of tokens, and from there added to the store as one batch.  With the
    dictionary that the store was last analyzed with, nothing changes.
    """
    changed_results(spark, store_path, tokenizer).write.parquet(changes_path)
    changed = spark.read.parquet(changes_path)
    upsert_results(changed, store_path)
    return changed.select("id", "old_token_count", F.col("token_count").alias("new_token_count"), "tokens")


def analyzed_store(spark: SparkSession, posted: DataFrame, tokenizer: LexiconTokenizer, store_path: str) -> None:
    """Write the current result of every sentence, as ``tokenizer`` gives it, to a new result store."""
    upsert_results(result_rows(latest_gated_sentences(posted), tokenizer, keep=VERSION), store_path, batch_id=0)


# ---------------------------------------------------------------- lost sentences


def lost_sentences(posted: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Sentence-log messages of the current accepted sentences that never had a result."""
    answered = arrivals.select(F.col("sentence_id").alias("id"))
    lost = latest_gated_sentences(posted).where("status = 'accepted'").join(answered, "id", "left_anti")
    return sentence_envelopes(lost, keep=VERSION)


def resend_lost_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send accepted sentences without any result to the sentence log again."""
    ws, posted = new_workspace(spark, "resend_lost_sentences"), read_table(spark, data_dir, "posted_events")
    lost = lost_sentences(posted, read_table(spark, data_dir, "result_arrivals"))
    write_log(lost.withColumnsRenamed({"post_seq": "offset", "received_at": "timestamp"}), f"{ws}/sentences")
    return read_log(spark, f"{ws}/sentences").select("key", "value", F.col("offset").alias("post_seq"))


# ---------------------------------------------------------------- erasing a learner


def most_listed_learner(history: DataFrame) -> str | None:
    """The known learner with the most recommendation lists; of several, the first by id."""
    known = history.where("user_id is not null and user_id != 'anonymous'")
    top = known.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return top["user_id"] if top else None


def erase(spark: SparkSession, rows: DataFrame, user_id: str | None, path: str) -> tuple[int, int, int]:
    """Write ``rows`` without the learner's to ``path``; returns the rows before, erased and left.

    A learner is the exact id, whatever the row is about.  Rows without a learner stay.
    """
    own = F.col("user_id").eqNullSafe(F.lit(user_id)) & F.col("user_id").isNotNull()
    rows.where(~own).write.parquet(path)
    before, erased = rows.agg(F.count(F.lit(1)), F.count_if(own)).first()
    return before, erased, spark.read.schema(rows.schema).parquet(path).count()


def erase_learner(spark: SparkSession, stores: dict[str, DataFrame], user_id: str | None, out: str, model_path: str | None = None) -> DataFrame:
    """Erase a learner from every store and from the saved model; one row of counts for each store."""
    counts = [(name, *erase(spark, rows, user_id, f"{out}/{name}")) for name, rows in stores.items()]
    if model_path is not None and user_id is not None:
        erase_from_model(spark, model_path, user_id)
    return spark.createDataFrame(counts, "store string, rows_before long, rows_erased long, rows_left long")


def erase_learner_job(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Erase one learner from the feed, check store, click log, recommendation lists and model.

    Without a ``user_id`` it is the one with the most recommendation lists.
    """
    ws = new_workspace(spark, "erase_learner")
    posted, taps, history = (read_table(spark, data_dir, t) for t in ("posted_events", "token_taps", "rec_history"))
    retrain(spark, posted, f"{ws}/recommendations", f"{ws}/model")
    stores = {"events": posted, "checks": store_output(check_store(posted)), "taps": taps, "recommendations": history}
    return erase_learner(spark, stores, user_id or most_listed_learner(history), f"{ws}/left", f"{ws}/model")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

COMPACT_STORES_SQL = """
WITH versions AS (
  SELECT 'checks' AS store, id, post_seq, received_at FROM posted_events WHERE event_type = 'word_check' AND id IS NOT NULL
  UNION ALL
  SELECT 'results', id, post_seq, received_at FROM posted_events
  WHERE NOT coalesce(event_type = 'word_check', false) AND id IS NOT NULL AND regexp_matches(text, '[^\\x00-\\x20\\x7F]')),
latest AS (SELECT *, row_number() OVER (PARTITION BY store, id ORDER BY received_at DESC, post_seq DESC) AS rn FROM versions)
SELECT store, id, post_seq, epoch_us(received_at) < 1775001600000000 AS from_snapshot FROM latest WHERE rn = 1
"""

RESEND_LOST_SENTENCES_SQL = LATEST_SENTENCE_SQL + """
SELECT id AS key,
  '{' || concat_ws(',', '"id":' || to_json(id), '"text":' || to_json(clean), '"url":' || to_json(url), '"title":' || to_json(title),
    '"ts":' || CAST(ts AS VARCHAR), '"status":"accepted"') || '}' AS value, post_seq
FROM latest WHERE rn = 1 AND regexp_matches(clean, '[\\x{3000}-\\x{9FFF}]') AND id NOT IN (SELECT sentence_id FROM result_arrivals)
"""

ERASE_LEARNER_SQL = CHECK_STORE_SQL + """
, learner AS (
  SELECT user_id FROM rec_history WHERE user_id <> 'anonymous' GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
stores AS (
  SELECT 'events' AS store, user_id FROM posted_events UNION ALL SELECT 'checks', user_id FROM store
  UNION ALL SELECT 'taps', user_id FROM token_taps UNION ALL SELECT 'recommendations', user_id FROM rec_history)
SELECT store, count(*) AS rows_before, count(*) FILTER (user_id = (FROM learner)) AS rows_erased,
       count(*) FILTER ((user_id = (FROM learner)) IS NOT TRUE) AS rows_left
FROM stores GROUP BY store
"""
