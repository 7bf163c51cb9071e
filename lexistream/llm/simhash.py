"""Group documents by SimHash fingerprints that differ in few bits, by multi-index hashing.

Each bit of a 64-bit fingerprint is the majority vote of that bit over the
hashes of the document's word shingles, so near copies get near fingerprints.

Two fingerprints that differ in at most three bits have a half of 32 bits in
which they differ in at most one.  An index holds each fingerprint under both
of its halves, and each fingerprint looks up all values within one bit of its
own halves.  As the partner looks up the same way, it is enough to set a bit
that is not set.  What meets under one value is compared in full.

Equal fingerprints are one entry, however many documents have them.  Under one
value only as many links are made as connect its fingerprints, so a large group
of near copies gives no more links than it has members; very many are worked
off in pairs of bounded blocks.

Defined cases: A-Z are lower-cased, words end at ASCII white space.  A text with
fewer words than a shingle is hashed whole.  Null, empty and blank texts have
the fingerprint zero and link like any other.  Rows that repeat a key count as
documents of their own; a null key is never the smallest of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexistream.llm.batches import map_texts
from lexistream.llm.components import connected_components
from lexistream.llm.similarity_join import grouped
from lexistream.llm.tables import load, stored, with_small

#: Words in a shingle, and the most bits in which linked fingerprints differ.
WORDS, DISTANCE = 3, 3
SEED = 42
#: Fingerprints of one index value that are compared at once.
BLOCK = 32_768
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    data, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]) - 1
    size = min(words, len(found))
    starts = [0, *(ends[: len(found) - size] + 1).tolist()]
    stops = ends[size - 1 :].tolist()
    votes = np.zeros(64, np.int64)
    for first in range(0, len(starts), _AT_ONCE):
        part = slice(first, first + _AT_ONCE)
        hashes = np.array([xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[part], stops[part], strict=True)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), 1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def connect(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links, as pairs of positions, that connect all fingerprints within the distance of each other."""
    waiting = np.arange(len(prints))
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= DISTANCE
            found, waiting = waiting[near].tolist(), waiting[~near]
            reached += found
            yield from ((at, i) for i in found)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (fingerprint) as their distances do."""
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)]
    # The second half's values lie above those of the first.
    index = stored(prints.select("fingerprint", F.explode(F.array(halves[0], halves[1] + (1 << 32))).alias("value")), "simhash")
    balls = [F.when(half.bitwiseAND(1 << bit) == 0, half + (1 << bit) + (side << 32)) for side, half in enumerate(halves) for bit in range(32)]
    asked = prints.select("fingerprint", F.explode(F.array(*balls)).alias("value")).where("value is not null")
    met = index.unionByName(with_small(asked, stored(index.select("value").distinct(), "simhash"), "value", "left_semi"))
    met = stored(met, "simhash")
    shared = stored(met.groupBy("value").count().where("count > 1"), "simhash")
    met = with_small(met, shared, "value").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    met = met.withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("fingerprint", "value", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    keys = ["value", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, keys):
            values = group["fingerprint"].to_numpy()
            links = np.array([*connect(values)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([values[links[:, 0]], values[links[:, 1]]], names=["a", "b"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Each document's ``key``, ``fingerprint`` (long) and ``component_id``, the smallest key that links reach."""
    compute = lambda texts: [[fingerprint(t, words) for t in texts.to_pylist()]]
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = stored(map_texts(source, "text", "fingerprint long", lambda: compute, ["key"]), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "simhash")
    linked = connected_components(link_fingerprints(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    prints = prints.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = prints.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(prints.join(groups, "root").select("fingerprint", "component_id"), "simhash")
    return with_small(rows, groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the group that it links the document into."""
    groups = group_by_fingerprint(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
