"""Exact search for the rows with the highest inner product, on a bit-sliced index.

Vectors are quantised to integers.  The index keeps, for a block of rows, one
bitmap per bit of each attribute (its leading ``SLICES`` bits), and the full
integers beside them.  A query adds up the attribute slices, each weighted by
the query's own component, with bitmap arithmetic alone: full adders work on
all rows of the block at once.  The sum is again bit-sliced.  Walking it from
the most significant slice down yields the k-th highest sum.  The bits left out
of the slices bound how far a sum can be off, so only rows within that bound of
the k-th are resolved, by their exact inner products.

Each index block meets shares of several query blocks.  Queries are copied to
every index block, and an index block only once for a whole share of them, so
neither side has to fit anywhere as a whole.

Defined cases: vectors that are null or empty, or hold a null or non-finite
component, take no part.  Vectors are compared with those of the same length.
Rows with the query's id are its own and never its results.  Of repeated query
ids the smallest vector asks.  Ties go to the smaller id.  Quantised components
are exact up to 2**26 in size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexistream.llm.tables import load, stored

SCALE = 256
#: Leading bits of each attribute that are sliced.
SLICES = 6
#: Rows in an index block and queries in a query block, on average.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 512
#: Query blocks that a task runs on one index block.
SHARE_BLOCKS = 16


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null unless all of them are finite numbers."""
    whole = F.size(vector) > 0
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.coalesce(F.isnan(x), F.lit(True)))
    return F.when(whole & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class SlicedBlock:
    """Rows of one index block with the bitmaps of their attributes."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        lows = self.values.min(0)
        above = self.values - lows
        self.bits = min(SLICES, max(1, int(above.max()).bit_length()))
        self.shift = max(0, int(above.max()).bit_length() - SLICES)
        above >>= self.shift
        width = -(-len(ids) // 64) * 64
        planes = np.zeros((2, values.shape[1], self.bits, width), np.uint8)
        for b in range(self.bits):
            planes[0, :, b, : len(ids)] = (above.T >> b) & 1
        planes[1, :, :, : len(ids)] = 1 - planes[0, :, :, : len(ids)]  # for negative weights
        self.planes = np.packbits(planes, -1, bitorder="little").view(np.uint64).reshape(-1, width // 64)
        exists = np.zeros(width, np.uint8)
        exists[: len(ids)] = 1
        self.exists = np.packbits(exists, bitorder="little").view(np.uint64)

    def add_up(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's weighted sum, the least significant first.

        A negative weight counts the complement of its attribute, which shifts all sums alike.
        """
        size = np.abs(query)
        attribute, weight = np.nonzero((size[:, None] >> np.arange(int(size.max()).bit_length())) & 1)
        first = ((query[attribute] < 0) * len(query) + attribute) * self.bits
        place = (weight[:, None] + np.arange(self.bits)).ravel()
        plane = (first[:, None] + np.arange(self.bits)).ravel()
        slices, carried, level = [], [], 0
        while level <= place.max(initial=-1) or carried:
            rows = [self.planes[plane[place == level]], *carried]
            rows, carried = np.concatenate(rows), []
            while len(rows) > 1:
                third = len(rows) // 3
                if third:
                    a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                    odd = a ^ b
                    carried.append((a & b) | (odd & c))
                    rows = np.concatenate([odd ^ c, rows[3 * third :]])
                else:
                    carried.append(rows[:1] & rows[1:])
                    rows = rows[:1] ^ rows[1:]
            slices.append(rows[0] if len(rows) else np.zeros_like(self.exists))
            level += 1
        return slices

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, best first."""
        equal = self.exists.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1]).tolist()):
            equal[own // 64] &= ~np.uint64(1 << (own % 64))
        rows = others = equal
        if np.bitwise_count(others).sum() > k and query.any():
            slices = self.add_up(query)
            above, least = 0, 0  # rows surely higher; the k-th highest sum so far
            for level in range(len(slices) - 1, -1, -1):
                ones = equal & slices[level]
                count = int(np.bitwise_count(ones).sum())
                if above + count >= k:
                    equal, least = ones, least | 1 << level
                else:
                    above, equal = above + count, equal & ~slices[level]
            # What the dropped bits can add is less than this many units of the sums.
            least = max(0, least - int(np.abs(query).sum() * ((1 << self.shift) - 1)) // (1 << self.shift) - 1)
            rows, equal = np.zeros_like(others), others
            for level in range(len(slices) - 1, -1, -1):
                if least >> level & 1:
                    equal = equal & slices[level]
                else:
                    rows |= equal & slices[level]
                    equal = equal & ~slices[level]
            rows |= equal
        found = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = self.values[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def packed(rows: DataFrame, block: str) -> DataFrame:
    """One row a block: its ids and its vectors as bytes."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", kind="stable")
        values = np.array(frame["vector"].tolist(), np.int64)
        first = frame.iloc[0]
        return pd.DataFrame({"length": [first["length"]], block: [first[block]], "ids": [frame["id"].to_numpy(np.int64).tobytes()], "vectors": [values.tobytes()]})

    return rows.groupBy("length", block).applyInPandas(pack, f"length int, {block} int, ids binary, vectors binary")


def search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query: (query_id, rank, id, score).

    Both inputs have a unique ``id`` (long) and a ``vector`` of integers.
    """
    rows, queries = (df.where("id is not null and vector is not null").withColumn("length", F.size("vector")) for df in (rows, queries))
    row_blocks, query_blocks = rows.count() // BLOCK_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    number = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.groupBy("length", "id").agg(F.min("vector").alias("vector")).withColumn("query_block", number(query_blocks))
    asked = packed(asked, "query_block").withColumn("share", (F.col("query_block") / SHARE_BLOCKS).cast("int")).withColumn("row_block", every(row_blocks))
    index = packed(rows.withColumn("row_block", number(row_blocks)), "row_block").withColumn("share", every(-(-query_blocks // SHARE_BLOCKS)))

    def best(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(block) and len(asked):
            row = block.iloc[0]
            sliced = SlicedBlock(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, row["length"]))
            for part in asked.itertuples():
                vectors = np.frombuffer(part.vectors, np.int64).reshape(-1, part.length)
                for query_id, vector in zip(np.frombuffer(part.ids, np.int64).tolist(), vectors, strict=True):
                    ids, scores = sliced.top(query_id, vector, k)
                    out.append((np.full(len(ids), query_id), ids, scores))
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    keys = ["length", "row_block", "share"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    rows = load(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    rows = stored(rows.where("vector is not null"), "vectors")
    return search(rows, rows.where("id % 50 = 0"), k).withColumnRenamed("id", "vec_id")
