"""Invariants over the real tables: merge laws, panel sums, outcome partition, burst edges."""

import os

from pyspark.sql import functions as F

from lexistream.operators.sessions import assign_sessions
from lexistream.plans import analysis, dashboard, ingest


def test_merge_keeps_surfaces_and_never_adds_atoms(spark, data_root):
    d = os.path.join(data_root, "odd")
    tok = analysis.tokenizer_for(spark, d)
    analyzed = analysis.with_atoms(analysis.current_accepted(analysis._posted(spark, d)), tok)
    bad = analyzed.where(
        (F.array_join(F.transform("morphemes", lambda m: m["surface"]), "") != F.array_join(F.transform("atoms", lambda a: a["surface"]), ""))
        | (F.size("atoms") > F.size("morphemes"))
        | (F.array_join(F.transform("atoms", lambda a: a["surface"]), "") != F.replace(F.col("text"), F.lit(" "), F.lit("")))
    )
    assert bad.count() == 0


def test_daily_buckets_sum_to_total(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    daily = dashboard.daily_checks_90d_job(spark, d)
    assert daily.count() == 91
    total = dashboard.total_checks_90d_job(spark, d).first()["n_checks"]
    assert daily.agg(F.sum("n_checks")).first()[0] == total


def test_outcomes_partition_the_feed(spark, data_root):
    d = os.path.join(data_root, "odd")
    routed = ingest.ingest_route_gate_job(spark, d)
    posted = ingest._posted(spark, d).count()
    assert routed.count() == posted
    assert routed.where(~F.col("outcome").isin("check", "dropped", "accepted", "rejected")).count() == 0


def test_sessions_cross_chunk_edges(spark):
    # Made-up events 100 ms apart running across three 1-second chunks, then a pause.
    rows = [("k", t) for t in range(0, 3000, 100)] + [("k", 5000)]
    df = spark.createDataFrame(rows, "key string, ts long")
    out = assign_sessions(df, "key", "ts", gap_ms=250, chunk_ms=1000)
    starts = sorted({r["session_start"] for r in out.collect()})
    assert starts == [0, 5000]


def test_sessions_match_brute_force_with_a_hot_key(spark):
    import random

    # Made-up event times: one key holds a third of all rows, gaps cluster around the threshold.
    rnd = random.Random(7)
    rows = []
    for key, n in (("hot", 600), ("a", 300), ("b", 300), ("c", 1)):
        t = rnd.randrange(0, 10_000)
        for _ in range(n):
            t += rnd.choice([0, 1, 249, 250, 251, 400, 5000, rnd.randrange(0, 3000)])
            rows.append((key, t))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, ts long")
    for chunk in (1_000, 7_919, 1_000_000):
        got = {(r["key"], r["ts"]): r["session_start"] for r in assign_sessions(df, "key", "ts", 250, chunk).collect()}
        want = {}
        for key in {k for k, _ in rows}:
            times = sorted(t for k, t in rows if k == key)
            start = times[0]
            for prev, t in zip([None, *times], times):
                if prev is not None and t - prev > 250:
                    start = t
                want[(key, t)] = start
        assert got == want, chunk
