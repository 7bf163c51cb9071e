"""Document quality from supervised subword embeddings.

A document is a bag of hashed features: its words, pairs of neighbouring words
and byte n-grams.  Every feature has a small learned vector; the document is
their average, and a softmax layer turns it into class probabilities.  Vectors
and layer are trained together by stochastic gradient descent.

Because the layer is linear, a trained model folds each feature's vector into
one number, its pull towards the positive class.  Scoring a text then takes one
table look-up per feature and an average, over the whole text.

A text without features (null or empty) gets the probability that the bias
alone gives; without any training rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.batches import map_texts
from lexistream.llm.bytewords import TextBlock, mix, split_words, text_blocks
from lexistream.llm.tables import load

#: Labelled documents a model is fitted on at most, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 5_000
#: From this score on a document counts as good.
THRESHOLD = 0.7

_BITS = 18
_GRAMS = (2, 4)


def features(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed features in groups: (numbers, first of each text, end of each text)."""
    shift = np.uint64(64 - _BITS)
    words = split_words(block)
    first, last = words.texts[:-1], words.texts[1:]
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) if len(words.hashes) else words.hashes
    out = [((words.hashes >> shift).astype(np.int32), first, last), ((pairs >> shift).astype(np.int32), first, np.maximum(last - 1, first))]
    first, last = block.offsets[:-1], block.offsets[1:]
    for size in _GRAMS:
        grams = np.full(max(len(block.data) - size + 1, 0), size, np.uint32)
        for k in range(size):
            grams *= np.uint32(257)
            grams += block.data[k : k + len(grams)]
        grams *= np.uint32(2654435769)
        out.append(((grams >> np.uint32(32 - _BITS)).astype(np.int32), first, np.maximum(last - size + 1, first)))
    return out


def train(texts: list[str], labels: list[int], dims: int = 16, epochs: int = 8, rate: float = 8.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit on texts labelled 0 or 1; return each feature's pull towards 1, and the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << _BITS, dims)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (2, dims)).astype(np.float32), np.zeros(2, np.float32)
    bags = []
    for block in text_blocks(pa.array(texts, pa.string())):
        groups = features(block)
        for i in range(len(block.offsets) - 1):
            found, counts = np.unique(np.concatenate([f[a[i] : b[i]] for f, a, b in groups]), return_counts=True)
            bags.append((found, counts.astype(np.min_scalar_type(counts.max(initial=0)))))  # mostly one byte each
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            found, counts = bags[i]
            share = (counts / np.float64(max(counts.sum(), 1))).astype(np.float32)
            own = vectors[found]
            mean = share @ own
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            vectors[found] = own - (step * share)[:, None] * (error @ layer)
            layer -= 0.05 * step * np.outer(error, mean)
            bias -= 0.01 * step * error
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def score_texts(texts: pa.Array, pulls: np.ndarray, bias: float) -> np.ndarray:
    """The probability of class 1 for every whole text."""
    out = []
    for block in text_blocks(texts):
        total, count = np.zeros(len(block.offsets) - 1), np.zeros(len(block.offsets) - 1)
        for found, first, last in features(block):
            sums = np.concatenate([[0.0], np.cumsum(pulls[found], dtype=np.float64)])
            last = np.minimum(last, len(found))
            total += np.where(last > first, sums[last] - sums[np.minimum(first, last)], 0)
            count += np.maximum(last - first, 0)
        out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias))))
    return np.concatenate(out) if out else np.zeros(0)


def fit(training: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Fit on the first ``limit`` rows of ``training`` (key, text, label), in one task.

    Only the model comes back: the texts and their features would take more
    room than a driver may have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema({"text": pa.string(), "label": pa.int32()}))
        if rows.num_rows:
            pulls, bias = train(rows["text"].to_pylist(), rows["label"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([pulls.tobytes()]), pa.array([bias])], names=["pulls", "bias"])

    rows = training.where("text is not null and label in (0, 1)").orderBy("key").limit(limit).coalesce(1).sortWithinPartitions("key")
    model = rows.select("text", F.col("label").cast("int").alias("label")).mapInArrow(run, "pulls binary, bias double").first()
    return (np.frombuffer(model.pulls, np.float32), model.bias) if model else (np.zeros(1 << _BITS, np.float32), 0.0)


def score_documents(
    docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", keep: list[str] | None = None, output: str = "score"
) -> DataFrame:
    """Add ``output``, the probability that a document is good."""
    return map_texts(docs, text, f"{output} double", lambda: lambda texts: [score_texts(texts, *model)], keep)


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts and quality labels of at most ``limit`` labelled documents outside the held-out quarter.

    The choice is made on the narrow labels table; its bounded list of ids then picks the texts.
    """
    chosen = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = chosen.withColumn("key", F.xxhash64("doc_id")).orderBy("key", "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("key", "text", "label")


def held_out(doc_id):
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the labels outside the held-out quarter."""
    docs = load(spark, data_dir, "documents")
    model = fit(training_rows(docs, load(spark, data_dir, "labels")))
    return score_documents(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
