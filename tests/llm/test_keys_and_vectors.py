import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexistream.llm import topk_search
from lexistream.llm.sharding import assign_shards
from lexistream.llm.topk_search import quantised, search


def test_a_new_shard_only_takes_rows_and_slots_have_no_gaps(spark):
    keys = [*range(2000), *[7] * 500, *[None] * 300]
    rows = assign_shards(spark.createDataFrame([(k, "x", "own") for k in keys], "id long, slot string, _row string").repartition(6), "id", 9).collect()
    assert len(rows) == len(keys) and {r["_row"] for r in rows} == {"own"}
    assert assign_shards(spark.createDataFrame([], "id long, others string"), "id").columns == ["id", "others", "shard", "slot", "grown_shard"]
    assert all(r.grown_shard in (r["shard"], 9) for r in rows)
    for shard in range(9):
        slots = sorted(r.slot for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 100


@pytest.mark.parametrize("blocks", [(16_384, 512, 16), (90, 2, 2)])
def test_top_rows_equal_those_of_every_inner_product(spark, monkeypatch, blocks):
    for name, size in zip(("BLOCK_ROWS", "BLOCK_QUERIES", "SHARE_BLOCKS"), blocks, strict=True):
        monkeypatch.setattr(topk_search, name, size)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 340)}  # ties
    odd = [(900, None), (950, []), (951, [math.nan] * 6), (952, [None] * 6), (953, [math.inf] * 6), (1000, [0.5, 0.5])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<float>").select("id", quantised(F.col("v")).alias("vector"))
    found = {}
    for r in search(rows, rows.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    best = lambda q: sorted(((i, int(whole[i] @ whole[q])) for i in whole if i != q), key=lambda x: (-x[1], x[0]))[:5]
    assert found == {q: best(q) for q in whole if q % 50 == 0}
    assert search(rows.where("id < 0"), rows, 5).count() == search(rows, rows.where("id < 0"), 5).count() == 0
