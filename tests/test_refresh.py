"""The backtest never sees later checks, and refreshed lists are those a training would give the same factors."""

import os
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from lexistream.operators.recommend import raw_interactions
from lexistream.plans.recommendations import load_model, read_recommendation_store, retrain
from lexistream.plans.refresh import CUTOFF, TRAINED_UP_TO, backtest, learner_factors, nonnegative_solutions, refresh
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace


def test_later_checks_never_change_the_tested_lists(spark, data_root):
    posted = read_table(spark, os.path.join(data_root, "sf0.001"), "posted_events")
    late = F.col("ts") >= int(CUTOFF.timestamp() * 1000)
    tested = {r["user_id"]: r for r in backtest(posted).collect()}
    changed = {r["user_id"]: r for r in backtest(posted.withColumn("lemma", F.when(late, F.concat("lemma", F.lit("x"))).otherwise(F.col("lemma")))).collect()}
    assert tested and tested.keys() == changed.keys()
    for user, row in tested.items():
        assert len(set(row["recommended"])) == len(row["recommended"]) == 10
        assert changed[user]["recommended"] == row["recommended"]
        assert changed[user]["model_hits"] == changed[user]["popular_hits"] == 0
        relevant = {r["lemma"] for r in posted.where(late & (F.col("event_type") == "word_check") & (F.col("user_id") == user)).select("lemma").distinct().collect()} - {None}
        assert row["n_relevant"] == len(relevant) and row["model_hits"] == len(relevant & {*row["recommended"]})
    assert backtest(posted.limit(0)).isEmpty()


def test_nonnegative_solutions_meet_their_conditions():
    rng = np.random.default_rng(0)
    root = rng.normal(size=(40, 6, 9))
    a, b = root @ root.transpose(0, 2, 1), rng.normal(size=(40, 6))
    x = nonnegative_solutions(a, b, sweeps=20_000, enough=1e-10)
    slope = np.einsum("nij,nj->ni", a, x) - b
    assert (x >= 0).all() and (slope > -1e-5).all() and np.abs(slope[x > 0]).max() < 1e-5


def test_refreshed_learners_join_the_model_and_leave_others_alone(spark, data_root):
    posted, ws = read_table(spark, os.path.join(data_root, "sf0.001"), "posted_events"), new_workspace(spark, "test_refresh")
    retrain(spark, posted.where(F.col("received_at") < F.lit(TRAINED_UP_TO)), f"{ws}/store", f"{ws}/model")
    model, users, lemmas = load_model(spark, f"{ws}/model")
    before = {r["user_id"]: r["recs"] for r in read_recommendation_store(spark, f"{ws}/store").collect()}
    # A made-up new learner who looks up one known word.
    known = lemmas.orderBy("code").first()["value"]
    new = spark.createDataFrame([("word_check", "new learner", known)], "event_type string, user_id string, lemma string")
    new = posted.limit(0).unionByName(new.withColumn("received_at", F.lit(datetime(2026, 5, 1, tzinfo=timezone.utc))), allowMissingColumns=True)
    flat = refresh(spark, posted.union(new), TRAINED_UP_TO, f"{ws}/store", f"{ws}/model", f"{ws}/refresh").collect()
    lists = {u: sorted((r["rank"], r["score"], r["lemma"]) for r in flat if r["user_id"] == u) for u in {r["user_id"] for r in flat}}
    assert "new learner" in lists and before.keys() - lists.keys()
    for rows in lists.values():
        assert [r[0] for r in rows] == [*range(1, 11)] and len({r[2] for r in rows}) == 10
        scores = [r[1] for r in rows]
        assert scores == sorted(scores, reverse=True) and scores[-1] >= 0
    after = {r["user_id"]: r["recs"] for r in read_recommendation_store(spark, f"{ws}/store").collect()}
    assert all(after[u] == recs for u, recs in before.items() if u not in lists)
    refreshed, all_users, _ = load_model(spark, f"{ws}/model")
    assert sorted(map(tuple, refreshed.itemFactors.collect())) == sorted(map(tuple, model.itemFactors.collect()))
    assert all_users.count() == all_users.select("code").distinct().count() == users.count() + len(lists.keys() - before.keys())


def test_fitted_factors_explain_checks_as_well_as_the_training(spark, data_root):
    posted, ws = read_table(spark, os.path.join(data_root, "sf0.001"), "posted_events"), new_workspace(spark, "test_fold_in")
    retrain(spark, posted, f"{ws}/store", f"{ws}/model")
    model, users, lemmas = load_model(spark, f"{ws}/model")
    items = lemmas.join(model.itemFactors, F.col("code") == F.col("id")).select(F.col("value").alias("lemma"), "features")
    fitted = {r["user_id"]: np.array(r["features"]) for r in learner_factors(raw_interactions(posted), items).collect()}
    trained = {r["value"]: np.array(r["features"]) for r in users.join(model.userFactors, F.col("code") == F.col("id")).collect()}
    assert fitted.keys() == trained.keys()
    alike = [fitted[u] @ trained[u] / np.linalg.norm(fitted[u]) / np.linalg.norm(trained[u]) for u in trained]
    assert np.median(alike) > 0.98  # the last training step moved the lemmas after the learners
