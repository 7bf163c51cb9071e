"""Cluster vectors around k centroids exactly, without measuring most distances (Shallot search).

Vectors are quantised to integers, so distances, sums and ties are exact.

Each vector keeps its nearest and its second-nearest centroid, a bound that its
nearest distance can't exceed, and one that no other distance can undercut.
After the centroids move, both bounds give way by how far they moved; while they
stay apart, the vector stays where it is.  Otherwise the search starts from
whichever of the two remembered centroids is closer now and walks that
centroid's neighbours from near to far.  It ends where a neighbour lies farther
away than the start's distance plus the second-best found so far, a ball that
shrinks with each better find (Borgelt, 2020).  Distances that survive are
compared as integers, ties by the centroid's number.

A round is one pass over the vectors, which are written with what they
remember, and one sum for every cluster; only centroids reach the driver.

Defined cases: vectors that are null, of another length, or hold a null or
non-finite component take no part.  Of k starting vectors, equal ones stay apart
as centroids; the later of them remain empty and don't move.  With fewer than k
vectors there are fewer centroids.  Components are exact up to 2**26 in size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.llm.tables import load, stored
from lexistream.llm.topk_search import quantised

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
#: Bounds are floating-point numbers; each is loosened by this share, far more than they can be off.
_SLACK = 1e-9
_MEMORY = T.StructType().add("cluster", "integer").add("second", "integer").add("upper", "double").add("lower", "double")


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(-1)


class Centroids:
    """Centroids with their neighbours in order of distance, and how far each has just moved."""

    def __init__(self, values: np.ndarray, before: np.ndarray | None = None):
        self.values = values
        self.apart = np.sqrt(squared(values[:, None], values[None]).astype(float))
        np.fill_diagonal(self.apart, -1)  # a centroid comes first among its neighbours
        self.near = np.argsort(self.apart, 1, kind="stable")
        self.moved = np.zeros(len(values)) if before is None else np.sqrt(squared(values, before).astype(float))
        # The farthest that any centroid but one's own has moved.
        farthest = np.sort(self.moved)[::-1]
        self.others_moved = np.where(np.arange(len(values)) == np.argmax(self.moved), farthest[1:2].max(initial=0), farthest[0])

    def search(self, vectors: np.ndarray, start: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroids of each vector and their squared distances."""
        first, second = squared(vectors, self.values[start]), squared(vectors, self.values[other])
        swap = (second < first) | ((second == first) & (other < start))
        start, other = np.where(swap, other, start), np.where(swap, start, other)
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        origin, nearest, reach = start, start.copy(), np.sqrt(first.astype(float))
        left = np.arange(len(vectors))
        for step in range(1, len(self.values)):
            found = self.near[origin[left], step]
            inside = self.apart[origin[left], found] <= (reach[left] + np.sqrt(second[left].astype(float))) * (1 + _SLACK)
            left, found = left[inside], found[inside]
            if not len(left):
                break
            new = (found != nearest[left]) & (found != other[left])
            at, found = left[new], found[new]
            distance = squared(vectors[at], self.values[found])
            better = (distance < first[at]) | ((distance == first[at]) & (found < nearest[at]))
            ahead = ~better & ((distance < second[at]) | ((distance == second[at]) & (found < other[at])))
            to = at[better]
            other[to], second[to] = nearest[to], first[to]
            nearest[to], first[to] = found[better], distance[better]
            other[at[ahead]], second[at[ahead]] = found[ahead], distance[ahead]
        return nearest, other, first, second

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each vector remembers, brought up to date with these centroids."""
        if len(self.values) == 1:
            return cluster, second, upper, lower
        upper = (upper + self.moved[cluster]) * (1 + _SLACK)
        lower = (lower - self.others_moved[cluster]) * (1 - _SLACK)
        unsure = np.flatnonzero(~(upper < lower))
        upper[unsure] = np.sqrt(squared(vectors[unsure], self.values[cluster[unsure]]).astype(float)) * (1 + _SLACK)
        unsure = unsure[~(upper[unsure] < lower[unsure])]
        found = self.search(vectors[unsure], cluster[unsure], second[unsure])
        cluster[unsure], second[unsure] = found[:2]
        upper[unsure] = np.sqrt(found[2].astype(float)) * (1 + _SLACK)
        lower[unsure] = np.sqrt(found[3].astype(float)) * (1 - _SLACK)
        return cluster, second, upper, lower


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def assigned(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """Bring the memory of all vectors up to date; without one, a vector starts between the first two centroids."""
    kept = [f for f in rows.schema if f.name not in _MEMORY.names]
    known = len(kept) < len(rows.columns)
    fresh = (np.int32(0), np.int32(min(1, len(centroids.values) - 1)), np.inf, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                memory = [batch.column(c).to_numpy().copy() if known else np.full(batch.num_rows, v) for c, v in zip(_MEMORY.names, fresh, strict=True)]
                memory = centroids.assign(matrix(batch.column("vector")), *memory)
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *map(pa.array, memory)], names=[*(f.name for f in kept), *_MEMORY.names])

    return rows.mapInArrow(run, T.StructType([*kept, *_MEMORY]))


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down means of all clusters; an empty cluster's centroid stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            counts += np.bincount(cluster, minlength=len(counts))
            np.add.at(totals, cluster, matrix(batch.column("vector")))
        used = np.flatnonzero(counts)
        sums = pa.array(totals[used].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]), sums], names=["cluster", "n", "sums"])

    parts = rows.select("cluster", "vector").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", i)) for i in range(centroids.shape[1]))).alias("sums"))
    out = centroids.copy()
    for row in totals.collect():  # one row a centroid
        out[row["cluster"]] = np.array(row["sums"]) // row["n"]
    return out


def cluster_vectors(rows: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign the integer ``vector`` of each row to centroids that start as ``first`` and move ``rounds`` times.

    Returns the rows with ``cluster`` and ``distance`` (squared) added, and the
    centroids.  Other columns pass through; those named like one that is added, or
    like what a vector remembers, are replaced.
    """
    if not len(first):
        return rows.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("long")}), first
    rows, centroids = rows.drop("distance", *_MEMORY.names), Centroids(first)
    for _ in range(rounds):
        rows = stored(assigned(rows, centroids), "clusters")
        centroids = Centroids(moved(rows, centroids.values), centroids.values)
    rows = assigned(rows, centroids)
    schema = T.StructType([*(f for f in rows.schema if f.name not in _MEMORY.names), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = squared(matrix(batch.column("vector")), centroids.values[batch.column("cluster").to_numpy()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in schema.names[:-1]), pa.array(distance)], names=schema.names)

    return stored(rows.mapInArrow(measure, schema), "clusters"), centroids.values


def starting_vectors(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.where("id is not null").orderBy(digest, "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in chosen], np.int64)


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and how tight its cluster is."""
    rows = load(spark, data_dir, "embeddings").where(F.size("embedding") == DIMENSIONS)
    rows = rows.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector")).where("vector is not null")
    found, centroids = cluster_vectors(rows, starting_vectors(rows, clusters, seed), rounds)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    described = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
    described = described.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return found.join(F.broadcast(described), "cluster").select(  # one row a centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
