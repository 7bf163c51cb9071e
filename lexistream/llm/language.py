"""Language of each word and of each document, by a linear-chain conditional random field.

A document may switch languages, so words are labelled rather than documents.
A word's evidence comes from hashed features: the word itself (a learned
lexicon), its first and last two and three bytes, and the byte trigrams inside
it.  Learned transitions tie neighbouring words together, and forward-backward
gives every word a probability per language.  A document's language is the one
with the largest mean probability over all its words.

Chains are runs of up to ``CHAIN`` consecutive words of one text; a longer text
is several chains, all of which count.  Chains of a block advance together, one
word at a time, as arrays.

A null text, or one without a letter, is ``und`` with score 0; so is every text
if there was nothing to learn from.  Equal evidence goes to the language that
sorts first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.batches import map_texts
from lexistream.llm.bytewords import LETTERS, TextBlock, range_hashes, running_sums, split_words, text_blocks
from lexistream.llm.tables import load

#: Documents the field is fitted on at most, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 2_000
CHAIN = 64
UNKNOWN = "und"

_BITS = 17


class Field(NamedTuple):
    """A fitted field: evidence per feature and label, transition scores, the labels' names."""

    weights: np.ndarray
    transitions: np.ndarray
    labels: list[str]


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of each word (one row a word), the byte trigrams' features, where each word's trigrams start, and the texts' first words."""
    shift = np.uint64(64 - _BITS)
    sums = running_sums(block.data)
    starts, stops, hashes, texts = split_words(block, LETTERS, sums)
    columns = [hashes]
    for salt, size in enumerate((2, 3), 1):
        columns.append(range_hashes(sums, starts, np.minimum(starts + size, stops)) * np.uint64(2 * salt + 1))
        columns.append(range_hashes(sums, np.maximum(stops - size, starts), stops) * np.uint64(2 * salt + 101))
    whole = (np.stack(columns, 1) >> shift).astype(np.int32) if len(starts) else np.zeros((0, 5), np.int32)
    # Trigrams reach one byte beyond the word on either side, so that they see its edges.
    padded = np.concatenate([[32], np.where(LETTERS[block.data], block.data, 32), [32]]).astype(np.uint32)
    grams = (padded[:-2] * np.uint32(66049) + padded[1:-1] * np.uint32(257) + padded[2:] + np.uint32(1)) * np.uint32(2654435769)
    return whole, (grams >> np.uint32(32 - _BITS)).astype(np.int32), np.stack([starts, stops], 1), texts


def evidence(features: tuple, weights: np.ndarray) -> np.ndarray:
    """The score of every label for every word: the sum of its features, the trigrams averaged."""
    whole, grams, ranges, _ = features
    out = weights[whole].sum(1)
    sums = np.zeros((len(grams) + 1, weights.shape[1]))
    np.cumsum(weights[grams], 0, out=sums[1:])
    return out + (sums[ranges[:, 1]] - sums[ranges[:, 0]]) / (ranges[:, 1] - ranges[:, 0])[:, None]


def chains(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each chain."""
    counts = np.diff(texts)
    pieces = -(-counts // CHAIN)
    order = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(texts[:-1], pieces) + order * CHAIN
    return first, np.minimum(np.repeat(texts[1:], pieces) - first, CHAIN)


def marginals(scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``scores`` is (chain, word, label); ``mask`` tells which words exist.
    Returns each word's label probabilities and the expected number of each transition.
    """
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    count, length, labels = emit.shape
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
        behind[:, t] = np.where(mask[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
    found = ahead * behind
    found /= found.sum(2, keepdims=True)
    pairs = np.einsum("cti,ctj->ctij", ahead[:, :-1], behind[:, 1:] * emit[:, 1:]) * move if length > 1 else np.zeros((count, 0, labels, labels))
    pairs *= mask[:, 1:, None, None] / pairs.sum((2, 3), keepdims=True)
    return found, pairs.sum((0, 1))


def side_by_side(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of the chains as one array, and which of its cells hold a word."""
    steps = np.arange(counts.max(initial=1))
    mask = steps < counts[:, None]
    return np.where(mask, first[:, None] + steps, first[:, None]), mask


def train(texts: list[str], langs: list[str], epochs: int = 4, rate: float = 0.3, seed: int = 7) -> Field:
    """Fit weights and transitions by gradient steps on the log-likelihood.

    Labelled documents hold one language each.  So that the transitions also
    learn what a switch looks like, every second chain continues as another
    document's chain halfway.
    """
    labels = sorted(set(langs))
    weights, transitions = np.zeros((1 << _BITS, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    squares, rng = np.full_like(weights, 1e-4), np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    names = np.array([labels.index(langs[i]) for i in order])
    blocks = [(b.first, word_features(b)) for b in text_blocks(pa.array([texts[i] for i in order], pa.string()), 1 << 18)]
    for _ in range(epochs):
        for start, features in blocks:
            whole, grams, ranges, bounds = features
            if not len(whole):
                continue
            truth = np.repeat(names[start : start + len(bounds) - 1], np.diff(bounds))
            at, mask = side_by_side(*chains(bounds))
            other = rng.permutation(len(at))
            half = at.shape[1] // 2
            spliced = (np.arange(len(at)) % 2 == 0) & mask[:, half - 1 : half].all(1) & mask[other].all(1)
            at[spliced, half:], mask[spliced, half:] = at[other[spliced], half:], True
            found, moves = marginals(evidence(features, weights)[at], mask, transitions)
            error = -found
            np.put_along_axis(error, truth[at][..., None], np.take_along_axis(error, truth[at][..., None], 2) + 1, 2)
            error *= mask[..., None]
            by_word = np.stack([np.bincount(at.ravel(), error[..., k].ravel(), len(whole)) for k in range(len(labels))], 1)
            inside = np.repeat(by_word / (ranges[:, 1] - ranges[:, 0])[:, None], ranges[:, 1] - ranges[:, 0], 0)
            letters = grams[np.repeat(ranges[:, 0] - np.cumsum(ranges[:, 1] - ranges[:, 0]) + (ranges[:, 1] - ranges[:, 0]), ranges[:, 1] - ranges[:, 0]) + np.arange(len(inside))]
            numbers = np.concatenate([whole.ravel(), letters])
            for k in range(len(labels)):
                step = np.bincount(numbers, np.concatenate([np.repeat(by_word[:, k], whole.shape[1]), inside[:, k]]), 1 << _BITS)
                squares[:, k] += step**2
                weights[:, k] += rate * step / np.sqrt(squares[:, k])
            seen = np.zeros_like(transitions)
            both = mask[:, 1:] & mask[:, :-1]
            np.add.at(seen, (truth[at][:, :-1][both], truth[at][:, 1:][both]), 1)
            transitions += rate * (seen - moves) / max(both.sum(), 1) * len(labels)
    return Field(weights, transitions, labels)


def label_shares(block: TextBlock, field: Field) -> np.ndarray:
    """Each text's mean label probabilities over its words; zeros for a text without words."""
    features = word_features(block)
    bounds = features[3]
    out = np.zeros((len(bounds) - 1, len(field.labels)))
    if bounds[-1] and field.labels:
        first, counts = chains(bounds)
        at, mask = side_by_side(first, counts)
        found = marginals(evidence(features, field.weights)[at], mask, field.transitions)[0]
        text = np.searchsorted(bounds, first, "right") - 1
        np.add.at(out, text, (found * mask[..., None]).sum(1))
        out /= np.maximum(np.diff(bounds), 1)[:, None]
    return out


def detect_languages(docs: DataFrame, field: Field, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, its mean probability ``score``, and ``lang_shares`` (every language's share)."""

    def compute(texts: pa.Array) -> list:
        names, scores, shares = [], [], []
        for block in text_blocks(texts):
            for i, share in enumerate(label_shares(block, field)):
                # Bytes beyond ASCII may be signs rather than letters; only such texts need a closer look.
                written = share.any() and (_has_ascii_letter(block, i) or any(map(str.isalpha, texts[block.first + i].as_py())))
                names.append(field.labels[int(share.argmax())] if written else UNKNOWN)
                scores.append(min(float(share.max()), 1.0) if written else 0.0)
                shares.append(list(zip(field.labels, share.tolist(), strict=True)) if written else [])
        return [names, scores, shares]

    return map_texts(docs, text, "lang_pred string, score double, lang_shares map<string,double>", lambda: compute, keep)


def _has_ascii_letter(block: TextBlock, i: int) -> bool:
    data = block.data[block.offsets[i] : block.offsets[i + 1]]
    return bool(((data >= 0x61) & (data <= 0x7A)).any())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the field on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Field:
    """Fit on the text and language of at most ``limit`` documents outside the held-out fifth."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.xxhash64("doc_id").alias("key")).distinct().orderBy("key").limit(limit)
    rows = known.join(F.broadcast(chosen), "doc_id").select("text", "lang", "key").orderBy("key", "text").limit(limit).collect()
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else Field(np.zeros((1 << _BITS, 0)), np.zeros((0, 0)), [])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its language, by a field learned outside the held-out fifth."""
    docs = load(spark, data_dir, "documents")
    return detect_languages(docs, fit(docs), keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_shares"
    )
