"""The fan-out writes each routed event to exactly its sink, in one pass."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.operators.envelope import decode
from lexistream.operators.gate import with_outcome
from lexistream.plans.ingest import fan_out, read_outcomes, read_sink
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace
from lexistream.streaming import jobs as streams


def test_fan_out_sinks_hold_exactly_their_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    routed = with_outcome(read_table(spark, d, "posted_events"))
    path = f"{new_workspace(spark, 'test_fan_out')}/routed"
    fan_out(routed, path)
    assert read_outcomes(spark, path).count() == routed.count()
    counts = {r["outcome"]: r["n"] for r in routed.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    rejected_with_id = routed.where((F.col("outcome") == "rejected") & F.col("id").isNotNull()).count()
    assert read_sink(spark, path, "sentence_log").count() == counts.get("accepted", 0)
    assert read_sink(spark, path, "check_log").count() == counts.get("check", 0)
    results = read_sink(spark, path, "result_store")
    assert results.count() == rejected_with_id
    assert results.where(F.col("status") != "rejected").count() == 0
    log = read_sink(spark, path, "sentence_log")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "text", "status")])
    body = decode(log, schema)
    assert body.where(F.col("status") != "accepted").count() == 0


def test_streaming_gate_writes_the_same_sinks(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    ws = new_workspace(spark, "test_gate_sinks")
    stream = streams.posted_stream(spark, d)
    streams.start_gate(stream, ws, f"{ws}/checkpoint").awaitTermination()
    routed = with_outcome(read_table(spark, d, "posted_events"))
    assert spark.read.parquet(f"{ws}/routed").where(F.col("sink") == "check_log").count() == routed.where(F.col("outcome") == "check").count()
