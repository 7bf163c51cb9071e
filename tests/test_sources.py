"""The JSON event source, transport stripping and the keyed result store, on rows built here."""

import json
import os

from pyspark.sql import functions as F

from lexistream.operators.stores import read_results, upsert_results
from lexistream.sources.events import read_events, strip_transport


def test_read_events_ignores_unknown_fields_and_keeps_bad_lines(spark, tmp_path):
    # Made-up feed lines: a sentence with an extra member, a check, and a truncated record.
    lines = [
        json.dumps({"id": "s1", "text": "猫", "ts": 5, "extra": 1}, ensure_ascii=False),
        json.dumps({"event_type": "word_check", "id": "c1", "lemma": "猫", "user_id": "u-1"}, ensure_ascii=False),
        '{"id": "s2", "text": "犬"',
    ]
    path = tmp_path / "feed"
    path.mkdir()
    (path / "part-0.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_events(spark, str(path)).collect()
    assert len(rows) == 3
    by_id = {r["id"]: r for r in rows}
    assert by_id["s1"]["text"] == "猫" and by_id["s1"]["ts"] == 5
    assert by_id["c1"]["event_type"] == "word_check"
    assert by_id[None]["text"] is None


def test_strip_transport(spark):
    df = spark.createDataFrame([("a", "t", "1", "word_check")], "id string, `@timestamp` string, `@version` string, event_type string")
    assert strip_transport(df, ("event_type",)).columns == ["id"]


def test_result_store_keeps_the_latest_write(spark, tmp_path):
    store = str(tmp_path / "results")
    schema = (
        "id string, text string, url string, title string, ts long, status string, reason string, "
        "token_count int, tokens array<struct<surface:string>>, received_at timestamp, post_seq long"
    )
    first = spark.createDataFrame(
        [("s1", "hello", None, "t", 1, "rejected", "no_japanese", None, None, None, 1)], schema
    ).withColumn("received_at", F.timestamp_millis(F.lit(1000)))
    later = spark.createDataFrame(
        [("s1", "猫", None, None, 2, "analyzed", None, 1, [("猫",)], None, 2), (None, "x", None, None, 3, "analyzed", None, 0, [], None, 3)],
        schema,
    ).withColumn("received_at", F.timestamp_millis(F.lit(2000)))
    upsert_results(later, store)
    upsert_results(first, store)
    upsert_results(later, store)
    rows = read_results(spark, store).collect()
    assert [(r["id"], r["status"], r["text"]) for r in rows] == [("s1", "analyzed", "猫")]
    assert os.path.isdir(store)


def test_read_events_as_a_stream(spark, tmp_path):
    from lexistream.sources.workspace import new_workspace

    # Made-up feed lines landed as two files.
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "a.json").write_text(json.dumps({"id": "s1", "text": "猫", "ts": 1}, ensure_ascii=False) + "\n", encoding="utf-8")
    (feed / "b.json").write_text('{"id": "s2", "text": \n' + json.dumps({"event_type": "word_check", "id": "c1"}) + "\n", encoding="utf-8")
    ws = new_workspace(spark, "test_event_stream")
    stream = read_events(spark, str(feed), streaming=True)
    q = stream.writeStream.format("parquet").option("path", f"{ws}/out").option("checkpointLocation", f"{ws}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.read.parquet(f"{ws}/out").collect()
    assert sorted((r["id"] or "") for r in rows) == ["", "c1", "s1"]
