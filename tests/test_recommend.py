"""Recommendation laws: dictionaries, ALS top-k and the empty-input retrain."""

import os

from pyspark.sql import functions as F

from lexistream.operators.recommend import frequency_codes
from lexistream.plans import recommendations
from lexistream.sources.workspace import new_workspace


def test_frequency_codes_are_gap_free_and_ordered(spark):
    # Made-up frequencies with ties, spread over several partitions.
    rows = [(f"v{i:03d}", i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "value string, n long").repartition(5)
    coded = frequency_codes(df, "value", "n").collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["value"], r["code"]) for r in sorted(coded, key=lambda r: r["code"])] == [
        (v, i) for i, (v, _) in enumerate(expect)
    ]


def _check_laws(rows, unseen, seen):
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: r["rank"])
        lemmas = [r["lemma"] for r in rs]
        scores = [r["score"] for r in rs]
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert len(set(lemmas)) == len(lemmas) <= 10
        assert all(s >= 0 for s in scores) and all(a >= b for a, b in zip(scores, scores[1:]))
        if unseen:
            assert not set(lemmas) & seen[user]
    return set(by_user)


def test_top10_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    pairs = recommendations.interaction_counts_job(spark, d).collect()
    seen = {}
    for p in pairs:
        seen.setdefault(p["user_id"], set()).add(p["lemma"])
    assert _check_laws(recommendations.recommend_top10_job(spark, d).collect(), False, seen) == set(seen)
    assert _check_laws(recommendations.recommend_unseen_top10_job(spark, d).collect(), True, seen) <= set(seen)


def test_empty_retrain_writes_nothing(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    ws = new_workspace(spark, "test_empty_retrain")
    empty = recommendations._posted(spark, d).where(F.lit(False))
    assert recommendations.retrain(spark, empty, f"{ws}/store", f"{ws}/model") is None
    assert not os.path.exists(f"{ws}/model")


def test_retrain_saves_a_new_latest_version_and_keeps_the_old(spark, data_root):
    from lexistream.plans.recommendations import latest_model_version, load_model, retrain

    d = os.path.join(data_root, "sf0.001")
    ws = new_workspace(spark, "test_retrain_versions")
    posted = recommendations._posted(spark, d)
    first = retrain(spark, posted, f"{ws}/store", f"{ws}/model", run_seq=1)
    v1 = latest_model_version(spark, f"{ws}/model")
    retrain(spark, posted, f"{ws}/store", f"{ws}/model", run_seq=2)
    v2 = latest_model_version(spark, f"{ws}/model")
    assert v1 != v2 and v2 > v1 and os.path.isdir(v1)
    model, users, lemmas = load_model(spark, f"{ws}/model")
    assert model.rank == 16 and users.count() == first.select("user_id").distinct().count()
    store = recommendations.read_recommendation_store(spark, f"{ws}/store")
    assert store.count() == store.select("user_id").distinct().count()


def test_retrain_from_the_check_log_equals_retrain_from_the_table(spark, data_root):
    from lexistream.operators.gate import checks
    from lexistream.plans.ingest import check_envelopes
    from lexistream.sources.logs import write_log

    d = os.path.join(data_root, "sf0.001")
    ws = new_workspace(spark, "test_retrain_from_log")
    posted = recommendations._posted(spark, d)
    write_log(check_envelopes(checks(posted)), f"{ws}/check_log")
    from_log = recommendations.retrain_from_check_log(spark, f"{ws}/check_log", f"{ws}/store_a", f"{ws}/model_a")
    from_table = recommendations.retrain(spark, posted, f"{ws}/store_b", f"{ws}/model_b")
    a = sorted((r["user_id"], r["rank"], r["lemma"]) for r in from_log.collect())
    b = sorted((r["user_id"], r["rank"], r["lemma"]) for r in from_table.collect())
    assert a == b
