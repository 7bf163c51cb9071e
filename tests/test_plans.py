"""Physical-plan checks: analysis stays in the JVM, streams do not shuffle, top-k is pushed down."""

import os

from pyspark.sql import functions as F

from lexistream.operators.morphology import LexiconTokenizer, analyze_text
from lexistream.plans import dashboard
from lexistream.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_has_no_python_and_no_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    tok = LexiconTokenizer(read_table(spark, d, "lexicon"))
    df = read_table(spark, d, "posted_events").select(analyze_text(F.col("text"), tok).alias("t"))
    plan = plan_of(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_per_user_top_k_is_limited_before_the_window(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = plan_of(dashboard.user_top_words_job(spark, d))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_the_type_filter(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = plan_of(dashboard.popular_words_job(spark, d))
    assert "PushedFilters: [EqualNullSafe(event_type,word_check), IsNotNull(id)]" in plan
    assert "ReadSchema: struct<post_seq:bigint,received_at:timestamp,event_type:string,id:string,lemma:string>" in plan


def test_latest_by_key_reduces_before_the_shuffle(spark):
    # Made-up rows where one key holds a third of everything.
    from lexistream.operators.keyed import latest_by_key

    rows = [("hot" if i % 3 == 0 else f"k{i}", i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, seq long, v string")
    out = latest_by_key(df, "k", order=["seq"], columns=["v"])
    plan = plan_of(out)
    assert "partial_max_by" in plan
    assert {r["k"]: r["v"] for r in out.collect()}["hot"] == "v2997"


def test_day_partitioned_store_prunes_by_range(spark, tmp_path):
    from lexistream.operators.checks import read_days, write_day_partitioned

    # Made-up checks on three days, one without a time.
    day = 86_400_000
    rows = [("a", 0), ("b", day + 5), ("c", 2 * day + 5), ("d", None)]
    store = spark.createDataFrame(rows, "id string, ts long")
    path = str(tmp_path / "store")
    write_day_partitioned(store, path)
    got = read_days(spark, path, day, 2 * day - 1)
    assert sorted(r["id"] for r in got.collect()) == ["b"]
    assert "PartitionFilters: [isnotnull(day" in plan_of(got)
