"""Every stage of the pipeline acts on planted documents and leaves odd and clean ones alone."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from lexistream.llm.tables import load, stored


def test_stages(spark, odd_dir):
    rng = random.Random(11)
    docs = load(spark, odd_dir, "documents")
    good = load(spark, odd_dir, "labels").where("quality = 1").select("doc_id")
    pick = docs.join(good, "doc_id").where("length(text) between 900 and 4000 and lang = 'en'").orderBy("doc_id").limit(3).collect()
    item = load(spark, odd_dir, "benchmark").where("length(text) > 80").orderBy("item_id").first()["text"]
    # Made-up passages: four lines that two documents share.
    passage = "\n".join(" ".join(f"{rng.choice('bdgkmt')}{rng.choice('aeiou')}{rng.choice('lnrs')}{rng.randrange(99)}" for _ in range(15)) for _ in range(4))
    texts = {
        10**9: pick[0]["text"],  # a copy
        10**9 + 1: pick[1]["text"][:450] + f" {item} " + pick[2]["text"][-450:],
        10**9 + 2: None,
        10**9 + 3: "",
    }
    planted = spark.createDataFrame([(k, t, "en", "planted", len(t or "")) for k, t in texts.items()], docs.schema)
    docs = docs.unionByName(planted).withColumn("score", F.lit("own")).withColumn("lines", F.lit(1))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, before, odd_dir), "test_pipeline")
        if stage is not corpus_pipeline.encode_documents:
            assert docs.columns == before.columns
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.count() == len(kept[name]) and {10**9 + 2, 10**9 + 3} <= kept[name]
        assert {r["score"] for r in docs.select("score").distinct().collect()} == {"own"}
    stages = list(kept.values())
    assert all(later <= earlier for earlier, later in zip(stages, stages[1:]))
    assert stages[3] == stages[4]
    assert 10**9 not in stages[2] and 10**9 + 1 not in stages[3]
    assert docs.where("decoded is null or size(ids) = 0").count() == 0

    two = spark.createDataFrame([(1, f"one\n{passage}\nend"), (2, f"two\n{passage}\nlast")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, two, odd_dir).collect()}
    assert left == {1: f"one\n{passage}\nend", 2: "two\nlast"}


def test_no_documents(spark, odd_dir):
    docs = load(spark, odd_dir, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, odd_dir)
        assert docs.count() == 0
