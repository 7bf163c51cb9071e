"""Streams equal their batch counterparts, and a restart neither loses nor repeats rows."""

import os
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from lexistream.operators.stores import read_results
from lexistream.plans import ingest
from lexistream.plans.analysis import result_store_job, tokenizer_for
from lexistream.plans.ingest import read_sink
from lexistream.sources.feeds import land_ordered_feed
from lexistream.sources.logs import read_log, read_log_stream, write_log
from lexistream.sources.tables import read_stream_table
from lexistream.sources.workspace import new_workspace
from lexistream.streaming import jobs as streams
from lexistream.streaming.daily_counts import count_batch, read_daily_counts
from lexistream.streaming.deadlines import match_batch, read_matches
from tests.compare import spark_rows


def test_gate_stream_equals_batch(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    stream = streams.gate_stream_job(spark, d)
    batch = ingest.ingest_route_gate_job(spark, d).select("post_seq", "route", "outcome", "clean_text")
    assert spark_rows(stream) == spark_rows(batch)


def test_restart_resumes_without_loss_or_repeat(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    once = streams.sentence_analysis_stream_job(spark, d).select("post_seq", "id", "status", "token_count")
    restarted = streams.sentence_analysis_restart_job(spark, d)
    assert restarted.count() == restarted.select("post_seq").distinct().count()
    assert spark_rows(restarted) == spark_rows(once)


def test_debounce_stream_closes_bursts_with_the_watermark(spark):
    # Made-up selection changes of two clients, plus a late marker row that moves the watermark past them.
    rows = [("a", " 猫 ", "u", "t", 0), ("a", "猫が", "u", "t", 250), ("a", "犬", "u", "t", 501),
            ("b", "　", "u", "t", 100), ("marker", "x", None, None, 10_000_000)]
    df = spark.createDataFrame(rows, "client_id string, text string, url string, title string, ts long")
    ws = new_workspace(spark, "test_debounce_stream")
    land_ordered_feed(df, f"{ws}/feed", "ts", n_ranges=2)
    stream = read_stream_table(spark, f"{ws}/feed/*", "selections", max_files=1)
    streams.start_file_sink(streams.debounce_stream(stream, delay="1 minute"), f"{ws}/out", f"{ws}/ckpt").awaitTermination()
    got = sorted((r["client_id"], r["burst_start"], r["ts"], r["text"]) for r in spark.read.parquet(f"{ws}/out").where(F.col("client_id") != "marker").collect())
    assert got == [("a", 0, 250, "猫が"), ("a", 501, 501, "犬")]


def logged(spark, rows: list[tuple], path: str) -> None:
    """Append (offset, value) messages to a log, one file each."""
    write_log(spark.createDataFrame([(None, v, o) for o, v in rows], "key string, value string, offset long").coalesce(1), path)


def test_damaged_messages_and_a_restart_alter_no_result(spark, data_root):
    tok = tokenizer_for(spark, os.path.join(data_root, "odd"))
    ws = new_workspace(spark, "test_result_log")
    # Made-up messages: intact, cut short, empty, NULL, not an object, with a wrong type and an unknown member.
    logged(spark, [(1, '{"id":"a","text":"猫が","ts":5,"title":"t"}'), (2, '{"id":"b","text":"猫')], f"{ws}/log")
    logged(spark, [(3, ""), (4, None), (5, "[1]"), (6, '{"id":"c","text":"猫","x":1}')], f"{ws}/log")
    for _ in range(2):
        streams.start_analysis(read_log_stream(spark, f"{ws}/log", max_files=1), tok, f"{ws}/results", f"{ws}/checkpoint").awaitTermination()
        assert spark.read.parquet(f"{ws}/results").count() in (6, 7)
        if spark.read.parquet(f"{ws}/results").count() == 6:
            logged(spark, [(7, '{"id":"a","text":"\\"犬\\n"}')], f"{ws}/log")
    found = {r["offset"]: (r["key"], r["value"]) for r in read_log(spark, f"{ws}/results").collect()}
    assert len(found) == 7
    empty = (None, '{"status":"analyzed","token_count":0,"tokens":[]}')
    assert [found[i] for i in (2, 3, 4, 5)] == [empty] * 4
    assert found[1][0] == "a" and found[1][1].startswith('{"id":"a","text":"猫が","ts":5,"status":"analyzed","token_count":2,"tokens":[{"surface":"猫",')
    assert found[6][0] == "c" and found[7][1].startswith('{"id":"a","text":"\\"犬\\n","status"')


def test_rejected_and_analyzed_sentences_meet_in_the_result_store(spark, data_root):
    d = os.path.join(data_root, "odd")
    ws = new_workspace(spark, "test_result_store")
    routed = streams.run_gate(spark, d, ws)
    log = read_sink(spark, routed, "sentence_log", streaming=True)
    streams.start_analysis(log, tokenizer_for(spark, d), f"{ws}/log", f"{ws}/c1").awaitTermination()
    for turn in range(2):  # the second turn is another query that reads everything again
        streams.start_result_store(read_sink(spark, routed, "result_store", streaming=True), f"{ws}/store", f"{ws}/c2-{turn}").awaitTermination()
        streams.start_result_store(streams.read_result_log(spark, f"{ws}/log", streaming=True), f"{ws}/store", f"{ws}/c3-{turn}").awaitTermination()
        assert spark_rows(read_results(spark, f"{ws}/store")) == spark_rows(result_store_job(spark, d))


def test_daily_counts_ignore_replays_and_follow_moved_checks(spark):
    day = 86_400_000
    columns = "event_type string, id string, ts long, received_at timestamp, post_seq long"
    row = lambda i, ts, seq: ("word_check", i, ts, datetime(2026, 1, 1, 0, 0, seq), seq)
    batches = [
        [row("a", 0, 1), row("b", day, 2), row("a", 0, 3), row(None, 0, 4), row("c", None, 5), ("other", "x", 0, None, 6)],
        [row("a", 5 * day, 7), row("b", 9 * day, 1), row("d", 5 * day, 8)],  # a moves, an older b comes late
        [row("a", 5 * day, 7), row("d", 5 * day, 8)],  # delivered again
    ]
    ws, posted = new_workspace(spark, "test_daily_counts"), [spark.createDataFrame(b, columns) for b in batches]
    for i in (0, 1, 1, 2, 0):  # with repeated batches
        count_batch(posted[i], str(i), ws)
    assert {(r["day"].toordinal() - date(1970, 1, 1).toordinal(), r["n_checks"]) for r in read_daily_counts(spark, ws).collect()} == {(1, 1), (5, 2)}


def test_results_of_any_age_are_matched(spark):
    at = lambda s: datetime(2026, 1, 1, 0, 0, s)
    submitted = lambda i, s, seq: (i, int(at(s).replace(tzinfo=timezone.utc).timestamp() * 1000), at(59), seq, None)
    arrived = lambda i, s: (i, None, None, None, at(s))
    ws = new_workspace(spark, "test_matches")
    batches = [
        [arrived("early", 20), submitted("a", 0, 1), submitted("b", 0, 2), submitted("c", 5, 3)],
        [arrived("a", 30), arrived("b", 31), submitted("early", 10, 4), arrived("nobody", 1)],
        [arrived("a", 12), submitted("c", 25, 9), arrived("c", 50)],  # an earlier result and a newer copy
    ]
    for i in (0, 1, 1, 2):
        match_batch(spark.createDataFrame(batches[i], "id string, ts long, received_at timestamp, post_seq long, arrived_at timestamp"), str(i), ws, 30_000)
    rows = {r["id"]: (r["status"], r["result_at"]) for r in read_matches(spark, ws).collect()}
    assert rows == {"a": ("matched", at(12)), "b": ("timed_out", None), "c": ("matched", at(50)), "early": ("matched", at(20))}
    assert "b" not in {r["id"] for r in read_matches(spark, ws, as_of=at(15)).collect()}
