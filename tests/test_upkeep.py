"""Stores stay readable and equal through compaction, a new dictionary and an erased learner."""

import os

from pyspark.sql import functions as F

from lexistream.operators.gate import latest_gated_sentences
from lexistream.operators.morphology import LexiconTokenizer
from lexistream.operators.stores import RESULTS, compact, read_checks, read_results, read_versions, upsert_checks, upsert_results
from lexistream.plans import upkeep
from lexistream.plans.analysis import result_rows, result_store_job, tokenizer_for
from lexistream.plans.recommendations import load_model, retrain
from lexistream.sources.tables import POSTED_EVENTS, read_table
from lexistream.sources.workspace import new_workspace
from tests.compare import spark_rows


def test_readers_see_equal_rows_before_during_and_after_compaction(spark, data_root):
    posted = read_table(spark, os.path.join(data_root, "odd"), "posted_events")
    store, batches = new_workspace(spark, "test_compaction"), [posted.where(f"post_seq % 3 = {i}") for i in range(3)]
    for i in range(2):
        upsert_checks(batches[i], store, i)
    before = spark_rows(read_checks(spark, store))
    # A compaction that stopped before its end leaves rows, but no list of what they cover.
    spark.createDataFrame([], POSTED_EVENTS).write.parquet(f"{store}/snapshots/99990101T000000000000Z-unfinished/rows")
    assert spark_rows(read_checks(spark, store)) == before
    compact(spark, store, POSTED_EVENTS)
    assert spark_rows(read_checks(spark, store)) == before
    assert read_versions(spark, store, POSTED_EVENTS).where("not from_snapshot").isEmpty()
    upsert_checks(batches[0], store, 0)  # replayed after it was covered
    assert spark_rows(read_checks(spark, store)) == before
    upsert_checks(batches[2], store, 2)
    after = spark_rows(read_checks(spark, store))
    compact(spark, store, POSTED_EVENTS)
    assert spark_rows(read_checks(spark, store)) == after != before


def test_an_empty_store_reads_as_no_rows(spark):
    store = new_workspace(spark, "test_empty_store")
    assert read_results(spark, store).isEmpty()
    compact(spark, store, RESULTS)
    assert read_results(spark, store).isEmpty()


def test_token_lists_are_not_sorted_to_find_the_current_result(spark):
    """Made-up results: repeated versions of an id, within a batch and across batches, count once."""
    store = new_workspace(spark, "test_current_results")
    rows = "values ('a', 1L, 'old'), ('a', 2L, 'new'), ('b', 1L, 'only'), ('c', 1L, 'same'), ('c', 1L, 'same'), (null, 1L, 'none') as t(id, post_seq, text)"
    for batch in ("first", "second"):
        upsert_results(spark.sql(f"select *, timestamp'2026-01-01' as received_at from {rows}"), store, batch)
    for _ in range(2):
        results = read_results(spark, store)
        assert sorted((r["id"], r["text"]) for r in results.collect()) == [("a", "new"), ("b", "only"), ("c", "same")]
        sorts = [line for line in results._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
        assert sorts and not any("tokens" in line for line in sorts)
        compact(spark, store, RESULTS)


def test_a_new_dictionary_changes_the_store_once(spark, data_root):
    d = os.path.join(data_root, "odd")
    older = LexiconTokenizer(read_table(spark, d, "lexicon").where("pos1 != '名詞'"))
    ws = new_workspace(spark, "test_reanalyze")
    upkeep.analyzed_store(spark, read_table(spark, d, "posted_events"), older, f"{ws}/results")
    compact(spark, f"{ws}/results", RESULTS)
    assert not upkeep.reanalyze(spark, f"{ws}/results", tokenizer_for(spark, d), f"{ws}/first").isEmpty()
    assert spark_rows(read_results(spark, f"{ws}/results")) == spark_rows(result_store_job(spark, d))
    assert upkeep.reanalyze(spark, f"{ws}/results", tokenizer_for(spark, d), f"{ws}/second").isEmpty()


def joined(plan) -> list:
    """The first input of every join in a plan."""
    inputs = [plan.children().apply(i) for i in range(plan.children().size())]
    return [*inputs[:1 if plan.nodeName() == "Join" else 0], *(found for child in inputs for found in joined(child))]


def test_a_new_dictionary_is_compared_without_moving_stored_token_lists(spark, data_root):
    d, store = os.path.join(data_root, "odd"), new_workspace(spark, "test_changed_results")
    upkeep.analyzed_store(spark, read_table(spark, d, "posted_events"), tokenizer_for(spark, d), store)
    older = LexiconTokenizer(read_table(spark, d, "lexicon").where("pos1 != '名詞'"))
    changed = upkeep.changed_results(spark, store, older)
    sides = joined(changed._jdf.queryExecution().optimizedPlan())
    assert sides and not any("array<" in side.schema().simpleString() for side in sides)
    was = {r["id"]: r for r in read_results(spark, store).collect()}
    rows = changed.collect()
    assert rows and all(r["tokens"] != was[r["id"]]["tokens"] and r["old_token_count"] == was[r["id"]]["token_count"] for r in rows)


def test_accepted_and_rejected_sentences_are_analyzed_in_one_pass(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = result_rows(latest_gated_sentences(read_table(spark, d, "posted_events")), tokenizer_for(spark, d))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == plan.count("Aggregate [") == 1
    assert {(r["status"], r["tokens"] is None) for r in rows.collect()} == {("analyzed", False), ("rejected", True)}


def test_lost_sentences_are_sent_until_they_are_answered(spark, data_root):
    d = os.path.join(data_root, "odd")
    posted, arrivals = read_table(spark, d, "posted_events"), read_table(spark, d, "result_arrivals")
    lost = upkeep.lost_sentences(posted, arrivals)
    assert not lost.isEmpty()
    answered = arrivals.unionByName(lost.select(F.col("key").alias("sentence_id"), F.lit(None).cast("timestamp").alias("arrived_at")))
    assert upkeep.lost_sentences(posted, answered).isEmpty()


def test_an_erased_learner_is_in_no_store_and_no_model(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    posted, ws = read_table(spark, d, "posted_events"), new_workspace(spark, "test_erase")
    retrain(spark, posted, f"{ws}/store", f"{ws}/model")
    model, users, lemmas = load_model(spark, f"{ws}/model")
    learner = users.where("value != 'anonymous'").orderBy("value").first()
    counts = upkeep.erase_learner(spark, {"events": posted}, learner["value"], f"{ws}/once", f"{ws}/model").first()
    assert counts["rows_erased"] > 0 and counts["rows_left"] == counts["rows_before"] - counts["rows_erased"]
    left = spark.read.parquet(f"{ws}/once/events")
    assert spark_rows(left) == spark_rows(posted.where(f"user_id is null or user_id != '{learner['value']}'"))
    assert upkeep.erase_learner(spark, {"events": left}, learner["value"], f"{ws}/twice").first()["rows_erased"] == 0
    smaller, left_users, left_lemmas = load_model(spark, f"{ws}/model")
    assert left_users.where(F.col("value") == learner["value"]).isEmpty() and left_users.count() == users.count() - 1
    assert smaller.userFactors.where(F.col("id") == learner["code"]).isEmpty()
    assert spark_rows(smaller.itemFactors) == spark_rows(model.itemFactors) and spark_rows(left_lemmas) == spark_rows(lemmas)
