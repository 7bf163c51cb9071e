"""Segmentation equals a plain greedy scan, in batch and stream, for lexicons of any size."""

import os

import pytest
from pyspark.sql import functions as F

from lexistream.operators.morphology import LexiconTokenizer
from lexistream.plans import analysis
from lexistream.plans.ingest import read_sink
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace
from lexistream.streaming.jobs import read_result_log, run_gate, start_analysis
from tests.compare import spark_rows


def greedy(text, surfaces, longest):
    out, i = [], 0
    while i < len(text or ""):
        if text[i] == " ":
            i += 1
            continue
        n = next((n for n in range(min(longest, len(text) - i), 1, -1) if text[i : i + n] in surfaces), 1)
        out.append(text[i : i + n])
        i += n
    return out


@pytest.fixture(scope="module", params=[0, 60_000])
def lexicon(request, spark, data_root):
    """The given lexicon, alone and with made-up entries: every surface followed by a number in katakana digits."""
    given = read_table(spark, os.path.join(data_root, "odd"), "lexicon")
    digits = F.translate(F.col("id").cast("string"), "0123456789", "アイウエオカキクケコ")
    made_up = spark.range(request.param).select(F.concat(F.lit("猫"), digits).alias("surface"), F.lit("名詞").alias("pos1"))
    return given.unionByName(made_up, allowMissingColumns=True)


def test_segmentation_equals_a_greedy_scan(spark, data_root, lexicon):
    surfaces = {r["surface"] for r in lexicon.select("surface").distinct().collect() if r["surface"]}
    longest = max(map(len, surfaces))
    # Made-up extra texts: empty, NULL, padded with spaces, a supplementary-plane character, long made-up surfaces.
    extra = spark.createDataFrame(
        [("e1", ""), ("e2", None), ("e3", "  猫 が "), ("e4", "𠮷食べ"), ("e5", "猫アイウエ猫オオオオオオオ")], "id string, text string"
    )
    posted = read_table(spark, os.path.join(data_root, "odd"), "posted_events")
    texts = analysis.current_accepted(posted).select("id", "text").unionByName(extra)
    rows = texts.select("text", LexiconTokenizer(lexicon).morphemes(F.col("text"))["surface"].alias("got")).collect()
    assert len(rows) > 5
    for r in rows:
        assert r["got"] == greedy(r["text"], surfaces, longest)


def test_stream_equals_batch(spark, data_root, lexicon):
    d = os.path.join(data_root, "odd")
    tok, ws = LexiconTokenizer(lexicon), new_workspace(spark, "test_segmentation")
    log = read_sink(spark, run_gate(spark, d, ws), "sentence_log", streaming=True)
    start_analysis(log, tok, f"{ws}/results", f"{ws}/checkpoint").awaitTermination()
    streamed = read_result_log(spark, f"{ws}/results").where("id is not null").select("text", "tokens").distinct()
    batch = analysis.analyzed_results(streamed.select(F.lit("").alias("id"), "text", F.lit("").alias("url"), F.lit(0).alias("ts")), tok)
    assert streamed.count() > 0
    assert spark_rows(streamed) == spark_rows(batch.select("text", "tokens"))
