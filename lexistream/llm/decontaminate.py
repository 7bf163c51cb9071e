"""Find documents that hold benchmark items, word for word or paraphrased.

Retrieval is latent semantic: documents are cut into overlapping passages, a
passage is its TF-IDF vector over hashed words, and a randomised singular value
decomposition of all passages gives every word a place in a space of ``DIMS``
dimensions.  The decomposition takes one pass: tasks multiply their passages
with a random matrix and back, the products are summed in Spark, and a small
factorisation on the driver turns the sum into singular vectors (the Nyström
variant).  Passages and items are compared by their cosine there, with all
dimensions scaled alike.

Common words say little about what a passage is about, so an item with hardly
any other words has no reliable place in that space.  For these items alone, an
index of their words names every stretch that holds at least half of them.

The passages named are then read: an item counts as found if most of its words
stand in the document in order (the longest common subsequence), or at least
half of them, provided that its answer, the last sentence, is among them and
has a word of its own, not only common ones.

Items with fewer than ``MIN_ITEM`` words have no passage to speak of.  They are
found where all their words stand side by side.

Words are told apart by 15-bit hashes, which is exact enough here because a
match needs many of them in order.  Items come in blocks of bounded size, so a
benchmark may have any number of them.

Defined cases: null and empty texts hold nothing.  A text shorter than a passage
is one passage.  Items with fewer than ``SHORTEST`` words stand in many texts by
chance, say nothing about a leak and are never found.  Repeated documents or
items give repeated rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.bytewords import ALPHANUMERIC, split_words, text_blocks
from lexistream.llm.batches import slices
from lexistream.llm.tables import load, stored

#: A passage is two neighbouring steps of so many words.
STEP = 20
#: Dimensions of the latent space, and the least cosine of a passage worth reading with an item
#: as long as itself.  A shorter item fills less of a passage, so its least cosine is lower.
DIMS, COSINE = 64, 0.5
#: Share of an item passage's telling words that a passage must have to be read.
SHARED = 0.35
#: Shares of an item's words found in order: enough alone, and enough together with the answer.
FOUND, FOUND_WITH_ANSWER = 0.6, 0.5
#: Items with fewer telling words than this are looked up by all their words, and need more of them in order.
FEW_TELLING, FOUND_COMMON = 6, 0.75
MIN_ITEM, SHORTEST = 8, 4
#: Items compared in one pass over the passages.
ITEM_BLOCK = 20_000
#: Words that occur in a larger share of passages than this say nothing about what one is about,
#: if they occur at least ``SEEN`` times.
COMMON, SEEN = 0.003, 100

#: Words in a part of an item at most: a stretch as long lies within three neighbouring steps wherever it starts.
PART = 2 * STEP + 1
#: Share of a part's words, its commonest, that the index leaves out; a part must then have so many fewer.
LEFT_OUT = 0.3

_FEATURES = 1 << 15
_PARTS = 16


def hashed_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        words = split_words(block, ALPHANUMERIC)
        numbers = (words.hashes >> np.uint64(49)).astype(np.uint16)
        yield from (numbers[a:b] for a, b in zip(words.texts[:-1].tolist(), words.texts[1:].tolist(), strict=True))


def read_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Hashed words of each document, and one more row a task with how often it met each of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES, np.int64)
        names = ["key", "words", "counts"]
        for batch in batches:
            for part in slices(batch, "text"):
                words = list(hashed_words(part.column("text")))
                counts += np.bincount(np.concatenate(words), minlength=_FEATURES)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array([w.tobytes() for w in words], pa.binary()), pa.nulls(len(words), pa.binary())], names=names)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, batch.column("key").type), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()])], names=names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, words binary, counts binary")


def summed(parts: DataFrame, kind: type) -> np.ndarray:
    """Add up arrays that tasks give as rows (part, bunch, data); parts of the sum come back in order."""

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(x, kind) for x in frame["data"]))
        return pd.DataFrame({"part": frame["part"].iloc[:1], "bunch": frame["bunch"].iloc[:1], "data": [total.tobytes()]})

    schema = "part int, bunch int, data binary"
    parts = parts.groupBy("part", "bunch").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema)
    rows = sorted(parts.collect(), key=lambda r: r.part)
    return np.concatenate([np.frombuffer(r.data, kind) for r in rows]) if rows else np.zeros(0, kind)


def in_parts(array: np.ndarray) -> pd.DataFrame:
    bunch = TaskContext.get().partitionId() % 32
    pieces = np.array_split(array.ravel(), _PARTS)
    return pd.DataFrame({"part": np.arange(_PARTS, dtype=np.int32), "bunch": np.full(_PARTS, bunch, np.int32), "data": [p.tobytes() for p in pieces]})


def add_up(groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of each group; equal groups lie together. Neighbours are added in pairs until each group has one row."""
    while len(groups):
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        rank = np.arange(len(groups)) - np.repeat(first, np.diff(first, append=len(groups)))
        odd = rank % 2 == 1
        if not odd.any():
            break
        second = np.flatnonzero(odd)
        rows[second - 1] += rows.take(second, 0)
        groups, rows = groups[~odd], rows[~odd]
    return groups, rows


class Passages:
    """Steps and passages of several documents' words, laid end to end."""

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray):
        sizes = np.array([len(d) for d in documents])
        self.words = np.concatenate(documents) if documents else np.zeros(0, np.uint16)
        steps = -(-sizes // STEP)
        self.owner = np.repeat(np.arange(len(sizes)), steps)
        self.place = (np.arange(len(self.owner)) - np.repeat(np.cumsum(steps) - steps, steps)) * STEP
        begins = np.repeat(np.cumsum(sizes) - sizes, steps) + self.place
        step = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(self.words))))
        self.every_step = step
        telling = weights[self.words] > 0
        self.telling, self.step = self.words[telling], step[telling]
        self.follows = np.append(self.owner[1:] == self.owner[:-1], False)[: len(self.owner)]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The sum of the words' vectors for the passage that starts with each step."""
        out = np.zeros((len(self.owner), vectors.shape[1]), np.float32)
        if len(self.step):
            steps, sums = add_up(self.step, vectors.take(self.telling, 0))
            out[steps] = sums
        out[:-1][self.follows[:-1]] += out[1:][self.follows[:-1]].copy()
        return out

    def spread(self, passages: np.ndarray) -> np.ndarray:
        """For each hashed word, the sum over the passages that hold it: ``project`` transposed."""
        both = passages.copy()
        both[1:][self.follows[:-1]] += passages[:-1][self.follows[:-1]]
        out = np.zeros((_FEATURES, passages.shape[1]), np.float32)
        if len(self.step):
            order = np.argsort(self.telling, kind="stable")
            words, sums = add_up(self.telling[order].astype(np.int64), both.take(self.step[order], 0))
            out[words] = sums
        return out

    def marks(self) -> np.ndarray:
        """A bitmap of 1,024 bits for each passage, with a bit for each of its telling words."""
        bits = np.zeros((len(self.owner), 1024), bool)
        bits[self.step, self.telling & 1023] = True
        bits[:-1] |= bits[1:] & self.follows[:-1, None]
        return np.packbits(bits, 1).view(np.uint64)


def three_steps(rows: np.ndarray, follows: np.ndarray, join: np.ufunc) -> np.ndarray:
    """Each step's row joined with those of the next two steps of the same document."""
    out = rows.copy()
    join(out[:-1], rows[1:] * follows, out=out[:-1])
    join(out[:-2], rows[2:] * (follows[:-1] & follows[1:]), out=out[:-2])
    return out


class WordIndex:
    """Finds the steps from which three steps hold at least half the words of some part of an item."""

    def __init__(self, items: list[np.ndarray], counts: np.ndarray):
        cut = [np.array_split(w, -(-len(w) // PART)) if len(w) else [] for w in items]
        parts = [p[np.argsort(counts[p], kind="stable")] for pieces in cut for p in pieces]
        self.item = np.repeat(np.arange(len(items)), [len(pieces) for pieces in cut])
        sizes = np.array([len(p) for p in parts], np.int64)
        left_out = (sizes * LEFT_OUT).astype(np.int64)
        self.needed = (sizes + 1) // 2 - left_out
        self.marks = self.bitmaps(np.repeat(np.arange(len(parts)), sizes), np.concatenate([*parts, np.zeros(0, np.uint16)]), len(parts))
        # Each missing word costs one bit at most.
        self.least = np.bitwise_count(self.marks).sum(1, dtype=np.int64) - sizes // 2
        words = np.concatenate([*(p[: len(p) - n] for p, n in zip(parts, left_out, strict=True)), np.zeros(0, np.uint16)])
        self.parts = np.repeat(np.arange(len(parts)), sizes - left_out)[np.argsort(words, kind="stable")]
        self.many = np.bincount(words, minlength=_FEATURES)
        self.first = np.cumsum(self.many) - self.many

    @staticmethod
    def bitmaps(rows: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        bits = np.zeros((count, 1024), bool)
        bits[rows, words & 1023] = True
        return np.packbits(bits, 1).view(np.uint64)

    def near(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a step and an item, some steps at a time."""
        steps, parts = len(passages.owner), len(self.item)
        if not parts:
            return
        size = max(4_000_000 // parts, 16)
        for begin in range(0, steps, size):
            count = min(size + 2, steps - begin)
            low, high = np.searchsorted(passages.every_step, [begin, begin + count])
            words, rows = passages.words[low:high], passages.every_step[low:high] - begin
            many = self.many[words]
            place = np.arange(many.sum()) + np.repeat(self.first[words] - np.cumsum(many) + many, many)
            hits = np.bincount(np.repeat(rows * parts, many) + self.parts[place], minlength=count * parts)
            hits = np.minimum(hits, 80).astype(np.uint8).reshape(count, parts)  # three of them fit a byte
            marks = self.bitmaps(rows, words, count)
            follows = passages.follows[begin : begin + count - 1, None]
            hits, marks = three_steps(hits, follows, np.add), three_steps(marks, follows, np.bitwise_or)
            at, part = np.nonzero(hits[:size] >= self.needed)
            held = np.bitwise_count(marks[at] & self.marks[part]).sum(1, dtype=np.int64) >= self.least[part]
            yield at[held] + begin, self.item[part[held]]


class Phrases:
    """Finds short items, of ``SHORTEST`` words or more, where all their words stand side by side."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        self.starting: dict[int, list[int]] = {}
        for i, words in enumerate(items):
            if SHORTEST <= len(words) < MIN_ITEM:
                self.starting.setdefault(int(self.openings(words)[0]), []).append(i)
        self.wanted = np.array(sorted(self.starting), np.uint64)

    @staticmethod
    def openings(words: np.ndarray) -> np.ndarray:
        """The ``SHORTEST`` words from each place on as one number."""
        count = max(len(words) - SHORTEST + 1, 0)
        return reduce(np.bitwise_or, (words[i : i + count].astype(np.uint64) << np.uint64(15 * i) for i in range(SHORTEST)))

    def found_in(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each item that stands in a document's words, with its first place."""
        if not len(self.wanted) or len(words) < SHORTEST:
            return
        openings, seen = self.openings(words), set()
        for place in np.flatnonzero(np.isin(openings, self.wanted)).tolist():
            for i in self.starting[int(openings[place])]:
                if i not in seen and np.array_equal(words[place : place + len(self.items[i])], self.items[i]):
                    seen.add(i)
                    yield i, place


def in_groups(batches: Iterator[pd.DataFrame], words: int = 200_000) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and words of documents, some hundred thousand words at a time."""
    for batch in batches:
        documents = [np.frombuffer(w, np.uint16) for w in batch["words"]]
        cut = np.cumsum([len(d) for d in documents]) // words
        edges = [0, *(np.flatnonzero(np.diff(cut)) + 1).tolist(), len(documents)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch["key"].iloc[a:b], documents[a:b]


def word_counts(table: DataFrame) -> np.ndarray:
    """How often the documents have each hashed word."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["counts"]:
                yield in_parts(np.frombuffer(data, np.int64))

    counts = summed(table.where("counts is not null").select("counts").mapInPandas(counted, "part int, bunch int, data binary"), np.int64)
    return counts if len(counts) else np.zeros(_FEATURES, np.int64)


def word_vectors(table: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Each hashed word's place in the latent space, weighted by how rare it is."""
    if not counts.any():
        return np.zeros((_FEATURES, DIMS), np.float32)
    share = np.maximum(counts, 1) * 2 * STEP / counts.sum()
    telling = (counts > 0) & ((share < COMMON) | (counts < SEEN))
    weights = np.where(telling, np.log1p(1 / share), 0).astype(np.float32)
    if not telling.any():
        return np.zeros((_FEATURES, DIMS), np.float32)
    start = np.random.default_rng(7).normal(size=(_FEATURES, DIMS)).astype(np.float32)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((_FEATURES, DIMS), np.float32)
        for _, documents in in_groups(batches):
            passages = Passages(documents, weights)
            total += passages.spread(passages.project(weights[:, None] * start))
        yield in_parts(weights[:, None] * total)

    documents = table.where("words is not null").select("key", "words")
    # Every task adds a whole matrix, so there are as many as keep all cores busy, not one for each file.
    tasks = min(int(counts.sum() // 4_000_000) + 1, 4 * table.sparkSession.sparkContext.defaultParallelism)
    product = summed(documents.coalesce(tasks).mapInPandas(multiply, "part int, bunch int, data binary"), np.float32).reshape(_FEATURES, DIMS).astype(np.float64)
    core = start.T @ product
    values, turns = np.linalg.eigh((core + core.T) / 2)
    kept = values > values.max() * 1e-6
    product = product @ (turns[:, kept] / np.sqrt(values[kept]))
    # Its singular vectors, from the small matrix of its columns' products; a full decomposition would copy it several times.
    squares, turns = np.linalg.eigh(product.T @ product)
    places = product @ (turns / np.maximum(squares, squares.max() * 1e-12))
    # Frequent words would outweigh all others here, so each word keeps its direction and gets its TF-IDF weight back.
    places *= (weights / np.maximum(np.sqrt(np.einsum("ij,ij->i", places, places)), 1e-9))[:, None]
    return places.astype(np.float32)


def common_length(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, x in enumerate(one):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(one)) - 1
    for x in other:
        both = row & places.get(x, 0)
        row = ((row + both) | (row - both)) & full
    return len(one) - row.bit_count()


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-9)


class Items:
    """A block of benchmark items, ready to be compared with passages."""

    def __init__(self, ids: list, texts: list[str], vectors: np.ndarray, counts: np.ndarray):
        words = list(hashed_words(pa.array(texts, pa.string())))
        last = [re.split(r"[.!?]\s+|\n", (t or "").strip())[-1] for t in texts]
        self.ids, self.words = ids, [w.tolist() for w in words]
        self.known = vectors.any(1)
        # An answer of common words alone stands in many texts, so it proves nothing.
        self.answers = [w.tolist() if self.known[w].any() else [] for w in hashed_words(pa.array(last, pa.string()))]
        self.phrases = Phrases(words)
        words = [w if len(w) >= MIN_ITEM else w[:0] for w in words]
        few = np.array([self.known[w].sum() < FEW_TELLING for w in words], bool)
        self.enough = np.where(few, FOUND_COMMON, FOUND).tolist()
        self.index = WordIndex([w if f else w[:0] for w, f in zip(words, few, strict=True)], counts)
        passages = Passages(words, self.known)
        sizes = np.array([len(w) for w in words])[passages.owner] - passages.place
        self.owner, self.marks = passages.owner, passages.marks()
        self.places = unit(passages.project(vectors)) / np.sqrt(np.minimum(sizes / (2 * STEP), 1))[:, None].astype(np.float32)
        self.least = np.ceil(SHARED * np.bitwise_count(self.marks).sum(1))

    def found_in(self, keys: list, documents: list[np.ndarray], vectors: np.ndarray) -> Iterator[tuple]:
        passages = Passages(documents, self.known)
        places, marks = unit(passages.project(vectors)), passages.marks()
        pairs = list(self.index.near(passages))
        for first in range(0, len(places), 4096):
            at, near = np.nonzero(places[first : first + 4096] @ self.places.T >= COSINE)
            at += first
            shared = np.bitwise_count(marks[at] & self.marks[near]).sum(1) >= self.least[near]
            pairs.append((at[shared], self.owner[near[shared]]))
        best: dict[tuple[int, int], tuple] = {}
        chosen = np.unique(np.concatenate([at * len(self.ids) + item for at, item in pairs])) if pairs else np.zeros(0, np.int64)
        for at, item in zip(*(x.tolist() for x in np.divmod(chosen, max(len(self.ids), 1))), strict=True):
            document, wanted = int(passages.owner[at]), self.words[item]
            begin = max(0, int(passages.place[at]) - len(wanted))
            stretch = documents[document][begin : int(passages.place[at]) + max(2 * STEP + len(wanted), 3 * STEP)].tolist()
            there, answer, enough = set(stretch), self.answers[item], self.enough[item]
            # Words in order are at most those that are there at all, which takes less time to count.
            held = sum(map(there.__contains__, wanted))
            if held < (FOUND_WITH_ANSWER if answer and sum(map(there.__contains__, answer)) >= 0.8 * len(answer) else enough) * len(wanted):
                continue
            share = common_length(wanted, stretch) / len(wanted)
            if share < FOUND_WITH_ANSWER:
                continue
            answered = bool(answer) and common_length(answer, stretch) >= 0.8 * len(answer)
            if (share >= enough or answered) and share > best.get((document, item), (0,))[0]:
                best[document, item] = share, begin, answered
        for (document, item), (share, begin, answered) in best.items():
            yield keys[document], self.ids[item], share, begin, answered
        for key, words in zip(keys, documents, strict=True):
            for item, place in self.phrases.found_in(words):
                yield key, self.ids[item], 1.0, place, bool(self.answers[item])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with items of ``benchmark`` (item_id, text).

    Returns one row for each pair: the key, ``item_id``, ``share`` of the item's
    words found in order, ``near_word`` (a word number shortly before them) and
    ``answered`` (whether the item's last sentence is there too).
    """
    table = stored(read_words(docs, key, text), "passages")
    counts = word_counts(table)
    vectors = word_vectors(table, counts)
    documents = table.where("words is not null").select("key", "words")
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, key), (benchmark, "item_id"))]
    schema = f"{key} {kinds[0]}, item_id {kinds[1]}, share double, near_word long, answered boolean"

    def search(items: Items) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for keys, words in in_groups(batches):
                yield pd.DataFrame(list(items.found_in(keys.tolist(), words, vectors)), columns=[key, "item_id", "share", "near_word", "answered"])

        return run

    blocks = benchmark.count() // ITEM_BLOCK + 1
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        found.append(documents.mapInPandas(search(Items([r.item_id for r in rows], [r.text for r in rows], vectors, counts)), schema))
    return reduce(DataFrame.union, found)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
