"""Made-up rows at the edges of the rules: trimming, missing lists, learners without checks, unfinished models."""

import pytest
from pyspark.sql import functions as F

from lexistream.functions.text import js_trim
from lexistream.operators.checks import check_store
from lexistream.operators.recommend import latest_lists
from lexistream.operators.stores import read_checks, upsert_checks
from lexistream.plans.analysis import result_outcome
from lexistream.plans.recommendations import COMPLETE, latest_model_version, serve
from lexistream.sources.tables import REC_HISTORY, read_table
from lexistream.sources.workspace import new_workspace
from tests.compare import spark_rows


@pytest.fixture(params=["true", "false"])
def either_mode(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_trim_keeps_what_stands_before_a_final_next_line_character(spark):
    row = spark.createDataFrame([("　abc \u0085",)], "t string").select(js_trim(F.col("t")).alias("t")).first()
    assert row.t == "abc \u0085"


def test_missing_lists_and_tokens_count_as_none(either_mode):
    history = either_mode.createDataFrame([(1, None, "u", None)], REC_HISTORY)
    assert latest_lists(history).first().n_recs == 0
    results = either_mode.createDataFrame([("a", "ok", None, None)], "id string, status string, reason string, tokens array<string>")
    assert result_outcome(results).first().outcome == "no_tokens"


def test_only_learners_are_served(spark):
    stored = spark.createDataFrame([("a", [("x", 1.0)]), ("gone", [("y", 1.0)])], "user_id string, recs array<struct<lemma:string,score:float>>")
    served = serve(spark.createDataFrame([("a",), ("b",)], "user_id string"), stored, [("z", 2.0)]).collect()
    assert {(r.user_id, r.lemma) for r in served} == {("a", "x"), ("b", "z")}


def test_an_unfinished_model_is_not_the_latest(spark):
    path = new_workspace(spark, "test_models")
    for version, last in (("1", COMPLETE), ("2", "als")):
        spark.range(1).write.parquet(f"{path}/versions/{version}/{last}")
    assert latest_model_version(spark, path) == f"{path}/versions/1"


def test_a_repeated_batch_leaves_the_check_store_as_it_is(spark, odd_dir):
    posted = read_table(spark, odd_dir, "posted_events")
    store = f"{new_workspace(spark, 'test_check_store')}/checks"
    upsert_checks(posted.where("post_seq % 2 = 0"), store, 0)
    upsert_checks(posted.where("post_seq % 2 = 1 or post_seq is null"), store, 1)
    once = spark_rows(read_checks(spark, store))
    upsert_checks(posted.where("post_seq % 2 = 0"), store, 0)
    assert spark_rows(read_checks(spark, store)) == once == spark_rows(check_store(posted))
