"""Align the tokens of two tokenizers over the same texts, and count which of their ids go together.

A is a byte-level BPE tokenizer, B a SentencePiece model.  Both cut the same
bytes (a space, then the text), so every token is an interval of bytes.  All
intervals of a batch are sorted by start; a group ends where the next start
reaches the highest end so far, which is where a token of A and one of B end
together.  Inside its group a token of A is linked with each token of B that it
shares bytes with.

The count of an id pair is the number of documents that link it.  Documents
lie in blocks of consecutive rows, and a block sends each of its distinct pairs
once to be counted over the corpus.  The table of counts goes to every task if
it is small; otherwise each block gets back the counts of just its own pairs.
So a pair that all documents have is one row a block, and no larger table has
to fit anywhere as a whole.

Defined cases: texts that are null or empty, or that a tokenizer does not give
back byte for byte, have no tokens, groups or links.  The strings of special
tokens are ordinary text.  Rows that repeat a key count as documents of their
own.  A text of any length is aligned whole.  Other columns pass through; an
input column named like an output column is replaced.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.llm.batches import map_texts
from lexistream.llm.piece_codec import MARK, ChunkEncoder, default_model
from lexistream.llm.tables import BROADCAST_ROWS, load, stored

#: Bytes of text in a block of documents; a longer text is a block of its own.
BLOCK_BYTES = 1_000_000
#: Bytes of text aligned at once: each takes some hundred bytes of memory on the way.
SLICE_BYTES = 250_000

#: How a byte-level vocabulary splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What ``align`` adds: first the groups, in either form, then the links.
_GROUPS = "a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>"
_DIGESTS = "n_a long, n_b long, n_groups long, groups_sha256 string"
_LINKS = "n_links long, n_best long, count_sum long"


class Spelling:
    """The bytes that each id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def spell(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.data[np.arange(lengths.sum()) + np.repeat(self.starts[ids] - before, lengths)]


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Tokens by id.  Bytes that don't print stand in the file as the characters from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printing}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printing)}
    return [bytes(byte_of[c] for c in token) for token in sorted(vocabulary, key=vocabulary.get)]


def byte_level_encoding(file: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file whose ids follow the order of its merges."""
    model = json.loads(file)["model"]
    tokens = byte_level_tokens(model["vocab"])
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if any(model["vocab"][m] != 256 + i for i, m in enumerate(merged)):
        raise ValueError("the ids of this tokenizer don't follow its merges")
    ranks = {token: i for i, token in enumerate(tokens[: 256 + len(merged)])}
    return tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model."""
    found = ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace(MARK, " ").encode() for i, p in found]


def flat(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts in one array, and how many each text has."""
    return np.concatenate(arrays).astype(np.int64), np.array([len(x) for x in arrays], np.int64)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``counts`` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def spelled_alike(ids: np.ndarray, counts: np.ndarray, spelling: Spelling, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which texts (``sizes`` bytes each of ``data``) their tokens give back byte for byte."""
    same = sums(spelling.lengths[ids], counts) == sizes
    differs = spelling.spell(ids[np.repeat(same, counts)]) != data[np.repeat(same, sizes)]
    same[same] = sums(differs, sizes[same]) == 0
    return same


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, from their lengths over the same bytes."""
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - np.concatenate([a_lengths, b_lengths])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]])) if len(order) else 0
    return group[: len(a_lengths)], group[len(a_lengths) :]


def overlaps(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share a byte."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    first = np.searchsorted(b_ends, a_ends - a_lengths, "right")
    counts = np.searchsorted(b_ends - b_lengths, a_ends, "left") - first
    before = np.cumsum(counts) - counts
    return np.repeat(np.arange(len(a_ends)), counts), np.arange(counts.sum()) + np.repeat(first - before, counts)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def id_type(lengths: np.ndarray) -> np.dtype:
    """The narrowest type that holds every id of a vocabulary, given the lengths of its tokens."""
    return np.min_scalar_type(max(len(lengths) - 1, 0))


def packed(values: np.ndarray, counts: np.ndarray, kind: np.dtype) -> pa.Array:
    """Lists of ids as bytes, which Spark stores and moves at far less cost."""
    ends = (np.cumsum(counts) * kind.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(values.astype(kind))])


def unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column, and how many each row has."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).astype(np.int64), pc.binary_length(column).to_numpy() // kind.itemsize


class Groups(NamedTuple):
    """Groups of some texts: their numbers of tokens of A and B, and how many groups each text has."""

    a_counts: np.ndarray
    b_counts: np.ndarray
    per_text: np.ndarray

    def digests(self, a: np.ndarray, b: np.ndarray, numbers: Spelling) -> list[str]:
        """The SHA-256 of each text's groups, written as ``1,2|3;4|5,6``; empty without groups.  ``numbers`` spells ``,id``."""
        ids = np.empty(len(a) + len(b), np.int64)
        a_through, b_through = np.cumsum(self.a_counts), np.cumsum(self.b_counts)
        ids[np.arange(len(a)) + np.repeat(b_through - self.b_counts, self.a_counts)] = a
        ids[np.arange(len(b)) + np.repeat(a_through, self.b_counts)] = b
        ends = np.concatenate([[0], np.cumsum(numbers.lengths[ids])])
        written = numbers.spell(ids)
        begins = ends[np.concatenate([[0], a_through + b_through])]
        written[begins[:-1]] = ord(";")
        written[ends[a_through + b_through - self.b_counts]] = ord("|")
        edges, data = begins[np.concatenate([[0], np.cumsum(self.per_text)])].tolist(), written.tobytes()
        return [hashlib.sha256(data[x + 1 : y]).hexdigest() if y > x else "" for x, y in zip(edges[:-1], edges[1:], strict=True)]


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, model: bytes) -> tuple[tiktoken.Encoding, ChunkEncoder, Spelling, Spelling, Spelling]:
    """Both encoders, their spellings, and that of ``,id``; a worker process keeps them for its next task."""
    a, b = spellings(byte_level, model)
    numbers = Spelling([b",%d" % i for i in range(max(len(a.lengths), len(b.lengths)))])
    return byte_level_encoding(byte_level), ChunkEncoder(model), a, b, numbers


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens; remembers the block that a task is in."""

    def __init__(self, byte_level: str, model: bytes):
        self.a_encoder, self.b_encoder, self.a, self.b, self.numbers = tokenizers(byte_level, model)
        self.block, self.filled = TaskContext.get().partitionId() << 32, 0

    def next_block(self, size: int) -> int:
        if self.filled and self.filled + size > BLOCK_BYTES:
            self.block, self.filled = self.block + 1, 0
        self.filled += size
        return self.block

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Groups, int]:
        """Ids of A, how many each text has, the same for B, the groups, and the bytes read."""
        data = [b" " + t.encode() if t else b"" for t in texts]
        sizes = np.array([len(d) for d in data], np.int64)
        none = np.zeros(0, np.uint32)
        a, a_counts = flat([self.a_encoder.encode_to_numpy(" " + t, disallowed_special=()) if t else none for t in texts])
        b, b_counts = flat(self.b_encoder.encode(texts))
        data = np.frombuffer(b"".join(data), np.uint8)
        same = spelled_alike(a, a_counts, self.a, data, sizes) & spelled_alike(b, b_counts, self.b, data, sizes)
        if not same.all():
            a, b = a[np.repeat(same, a_counts)], b[np.repeat(same, b_counts)]
            a_counts, b_counts = a_counts * same, b_counts * same
        a_group, b_group = coalesce(self.a.lengths[a], self.b.lengths[b])
        n = int(a_group[-1]) + 1 if len(a) else 0
        per_text = sums(np.concatenate([[True], np.diff(a_group) > 0])[: len(a)], a_counts)
        return a, a_counts, b, b_counts, Groups(np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n), per_text), int(sizes.sum())


def spellings(byte_level: str, model: bytes) -> tuple[Spelling, Spelling]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return Spelling(byte_level_tokens(json.loads(byte_level)["model"]["vocab"])), Spelling(piece_tokens(pieces))


class Links:
    """All links of some aligned documents: the pair of ids, as one number, and the document's position."""

    def __init__(self, rows: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray):
        (a, counts), (b, _) = unpacked(rows.column("a_packed"), id_type(a_lengths)), unpacked(rows.column("b_packed"), id_type(b_lengths))
        at_a, at_b = overlaps(a_lengths[a], b_lengths[b])
        self.pairs = a[at_a] << 32 | b[at_b]
        self.rows = np.repeat(np.arange(len(counts)), counts)[at_a]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, and how many of the documents link each."""
        pairs, at = np.unique(self.pairs, return_inverse=True)
        size = max(len(pairs), 1)
        return pairs, np.bincount(np.unique(self.rows * size + at) % size, minlength=len(pairs))


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned documents, block by block.

    They need no encoder any more, so a worker process that still keeps both
    from an earlier task lets go of them and their tables.
    """
    tokenizers.cache_clear()
    for batch in batches:
        if batch.num_rows:
            edges = np.flatnonzero(np.diff(batch.column("block").to_numpy())) + 1
            for first, last in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows], strict=True):
                yield batch.slice(first, last - first)


def align(
    docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text", keep: list[str] | None = None, digests: bool = False
) -> DataFrame:
    """Tokens, groups and links of every document.

    Adds ``a_ids`` and ``b_ids``; ``a_counts`` and ``b_counts``, the number of
    tokens in each group; ``n_links``; ``n_best``, the links whose pair has the
    highest count of all pairs with the same id of A; and ``count_sum``, the
    counts of all links together.  With ``digests`` the lists are replaced by
    ``n_a``, ``n_b``, ``n_groups`` and ``groups_sha256`` (see ``Groups.digests``),
    which take far less room.  ``keep`` names the input columns to return.
    """
    with open(byte_level_path, encoding="utf-8") as a_file, open(piece_path, "rb") as b_file:
        byte_level, model = a_file.read(), b_file.read()  # vocabularies of some hundred kB, sent along with the tasks
    a_lengths, b_lengths = (s.lengths for s in spellings(byte_level, model))

    def prepare():
        aligner = Aligner(byte_level, model)

        def compute(texts: pa.Array) -> list:
            a, a_counts, b, b_counts, groups, size = aligner.align([t or "" for t in texts.to_pylist()])
            if digests:
                described = [a_counts, b_counts, groups.per_text, groups.digests(a, b, aligner.numbers)]
            else:
                described = [lists(a, a_counts), lists(b, b_counts), lists(groups.a_counts, groups.per_text), lists(groups.b_counts, groups.per_text)]
            return [*described, np.full(len(texts), aligner.next_block(size)), packed(a, a_counts, id_type(a_lengths)), packed(b, b_counts, id_type(b_lengths))]

        return compute

    groups = _DIGESTS if digests else _GROUPS
    added = T.StructType.fromDDL(f"{groups}, {_LINKS}").names
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))
    aligned = stored(map_texts(rows, "text", f"{groups}, block long, a_packed binary, b_packed binary", prepare, ["row"], SLICE_BYTES), "alignment")

    def pairs_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_block(batches):
            pairs, documents = Links(part, a_lengths, b_lengths).counted()
            yield pa.RecordBatch.from_arrays([np.full(len(pairs), part.column("block")[0].as_py()), pairs, documents], names=["block", "pair", "documents"])

    pairs = stored(aligned.select("block", "a_packed", "b_packed").mapInArrow(pairs_of_blocks, "block long, pair long, documents long"), "alignment")
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = stored(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "alignment")

    schema = T.StructType([*(f for f in aligned.schema if f.name not in ("block", "a_packed", "b_packed")), *T.StructType.fromDDL(_LINKS)])

    def score(rows: pa.RecordBatch, pairs: np.ndarray, count: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
        links = Links(rows, a_lengths, b_lengths)
        at = np.searchsorted(pairs, links.pairs)
        totals = [np.bincount(links.rows, weight, minlength=rows.num_rows).astype(np.int64) for weight in (None, best[at], count[at])]
        return pa.RecordBatch.from_arrays([*(rows.column(c) for c in schema.names[:-3]), *map(pa.array, totals)], names=schema.names)

    columns = lambda table: [table[c].to_numpy() for c in ("pair", "count", "best")]
    if counts.count() <= BROADCAST_ROWS:
        known = columns(counts.toArrow().sort_by("pair"))
        scored = aligned.mapInArrow(lambda batches: (score(part, *known) for part in by_block(batches)), schema)
    else:
        wanted = pairs.select("block", "pair").distinct().join(counts, "pair")

        def score_block(rows: pa.Table, wanted: pa.Table) -> pa.Table:
            known = columns(wanted.sort_by("pair"))
            return pa.Table.from_batches([score(batch, *known) for batch in rows.to_batches()])

        scored = aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(score_block, schema)
    return scored.select(*(F.col("row")[c].alias(c) for c in kept), *added)


def default_byte_level() -> str:
    """The tokenizer of 50,257 ids in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def aligned_documents(spark: SparkSession, data_dir: str, byte_level_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Per document: how its byte-level tokens and its pieces line up, and how usual their links are in the corpus."""
    docs = load(spark, data_dir, "documents")
    aligned = align(docs, byte_level_path or default_byte_level(), piece_path or default_model(), keep=["doc_id"], digests=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
