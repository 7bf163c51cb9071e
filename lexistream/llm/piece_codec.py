"""Encode texts to SentencePiece ids and decode them again.

Pieces of the supported models never continue across a whitespace marker, so a
text splits into chunks (markers, then the characters up to the next marker)
that merge independently.  Each batch keeps a table of its distinct chunks:
every one is segmented once, and the texts' ids are put together from the table
by position.  Natural text repeats most of its words, so the costly merging
runs on a small share of them.  Nothing is shuffled.

A null text counts as empty; an empty text has only the end id.  Other columns
pass through; an input column named like an output column is replaced.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.batches import map_texts
from lexistream.llm.tables import load

MARK = "▁"
_CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Distinct chunks a task remembers between batches; beyond it the table starts anew.
TABLE_SIZE = 500_000


class ChunkEncoder:
    """Segments texts through a table of distinct chunks, with the ids the library itself gives."""

    def __init__(self, model: bytes, table_size: int = TABLE_SIZE):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table_size = table_size
        probe = f"a  b\t \n　Ｂ {MARK}c "
        crossing = re.compile(f"[^{MARK}]{MARK}")
        if any(crossing.search(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())):
            raise ValueError("this model has pieces that continue across whitespace")
        self._clear()
        if self.encode([probe])[0].tolist() != self.pieces.encode(probe):
            raise ValueError("this model rewrites text before it segments it")

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        # The library puts a marker before every text, which stands for the chunk's first one.
        found = self.pieces.encode([c[1:] for c in chunks], num_threads=1)
        found = [ids if c != MARK else [self.pieces.piece_to_id(MARK)] for c, ids in zip(chunks, found, strict=True)]
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks)), strict=True))
        self.ids = np.concatenate([self.ids, *(np.array(ids, np.int32) for ids in found)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without an end id."""
        if len(self.numbers) > self.table_size:
            self._clear()
        split = [_CHUNK.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if new := sorted(set().union(*split) - self.numbers.keys()):
            self._learn(new)
        number = self.numbers.__getitem__
        out = []
        for chunks in split:
            at = np.fromiter(map(number, chunks), np.int64, len(chunks))
            starts, counts = self.starts[at], self.starts[at + 1] - self.starts[at]
            before = np.cumsum(counts) - counts
            out.append(self.ids[np.arange(counts.sum()) + np.repeat(starts - before, counts)])
        return out


def encode_decode(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (array of int, the end id last) and ``decoded`` (the text those ids give)."""
    with open(model_path, "rb") as file:  # a vocabulary of some hundred kB, sent along with the tasks
        model = file.read()

    def prepare():
        encoder = ChunkEncoder(model)
        end = np.array([encoder.pieces.eos_id()], np.int32)

        def compute(texts: pa.Array) -> list:
            ids = [np.concatenate([x, end]) for x in encoder.encode([t or "" for t in texts.to_pylist()])]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            return [
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                [encoder.pieces.decode(x.tolist()) for x in ids],
            ]

        return compute

    return map_texts(docs, text, "ids array<int>, decoded string", prepare, keep)


def default_model() -> str:
    """The model of 32,000 pieces in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: its number of ids, and SHA-256 digests of the ids and of the text decoded from them."""
    coded = encode_decode(load(spark, data_dir, "documents"), model_path or default_model(), keep=["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
