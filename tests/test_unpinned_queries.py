"""Queries without an exact SQL answer, checked against brute force, round trips or planted structure."""

import os

from pyspark.sql import functions as F

from lexistream.operators.envelope import encode
from lexistream.operators.recommend import encode_ids, fit_recommender, recommend
from lexistream.plans import analysis, approx, dashboard
from lexistream.sources.workspace import new_workspace
from lexistream.streaming import jobs as streams
from tests.compare import duck_rows, spark_rows


def test_heavy_hitters_within_bounds(spark, data_root, duck_factory):
    d = os.path.join(data_root, "odd")
    true = dict(duck_rows(duck_factory(d), "SELECT lemma, count(*) FROM posted_events WHERE event_type = 'word_check' AND lemma IS NOT NULL GROUP BY 1"))
    n = sum(true.values())
    got = {r["lemma"]: r["est_checks"] for r in approx.approx_popular_words_job(spark, d).collect()}
    assert all(lemma in got for lemma, c in true.items() if c >= 0.01 * n)
    assert all(true[lemma] >= 0.005 * n and abs(e - true[lemma]) <= 0.001 * n for lemma, e in got.items())


def test_streamed_analysis_equals_batch_analysis_of_the_same_text(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    streamed = streams.sentence_analysis_stream_job(spark, d)
    tok = analysis.tokenizer_for(spark, d)
    batch = analysis.analyzed_results(streamed.select("post_seq", "id", "text", "url", "ts").withColumnRenamed("post_seq", "k"), tok, keep=("k",))
    left = streamed.select(F.col("post_seq").alias("k"), "token_count", "tokens")
    assert spark_rows(left) == spark_rows(batch.select("k", "token_count", "tokens"))


def test_dashboard_panels_equal_the_single_panels(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = dashboard.word_checks_dashboard_job(spark, d).collect()
    top = sorted((int(r["position"]), r["key"], r["n_checks"]) for r in rows if r["panel"] == "top_words")
    ref = sorted((r["rank"], r["lemma"], r["n_checks"]) for r in dashboard.top_words_90d_job(spark, d).collect())
    assert top == ref
    total = [r["n_checks"] for r in rows if r["panel"] == "total_checks"][0]
    assert sum(r["n_checks"] for r in rows if r["panel"] == "daily_checks") == total


def test_als_recovers_planted_groups(spark):
    # Made-up implicit feedback: learners u0..u19 check lemmas a0..a9, learners v0..v19 check b0..b9.
    rows = []
    for g, (users, items) in enumerate((("u", "a"), ("v", "b"))):
        for i in range(20):
            for j in range(10):
                if (i + j) % 3 != 0:
                    rows.append((f"{users}{i}", f"{items}{j}", 1 + (i * j) % 4))
    pairs = spark.createDataFrame(rows, "user_id string, lemma string, checks long")
    coded, users, lemmas = encode_ids(pairs)
    model = fit_recommender(coded)
    top = recommend(model, coded, users, lemmas, n=5).collect()
    hits = sum(1 for r in top if r["lemma"][0] == ("a" if r["user_id"][0] == "u" else "b"))
    assert hits / len(top) >= 0.95
