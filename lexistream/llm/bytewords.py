"""Words of many texts at once: byte ranges and 64-bit hashes, found with numpy.

Texts arrive as Arrow string arrays, so their UTF-8 bytes already lie next to
each other.  A word is a maximal run of bytes from a given class; every byte of
a multi-byte character is 0x80 or more, so a class that holds either all of
those or none never cuts a character.  A-Z are lower-cased, nothing else is.

A word's hash is the polynomial of its bytes modulo 2**64, taken from running
sums, then mixed.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in ``ranges`` (ends included)."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-cased letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Lower-cased letters and all characters beyond ASCII.
LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))


class TextBlock(NamedTuple):
    """Consecutive texts: lower-cased bytes, and where each of them starts (one more entry than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order; ``texts[i]:texts[i + 1]`` are those of its i-th text."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string array into blocks of about ``block_bytes``; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, _LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """Powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[inverse]) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse][:count]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return mix((sums[stops] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def split_words(block: TextBlock, word_bytes: np.ndarray = NOT_SPACE, sums: np.ndarray | None = None) -> Words:
    inside = word_bytes[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = block.offsets[:-1] < block.offsets[1:]
    firsts, lasts = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    begins[firsts], ends[lasts] = inside[firsts], inside[lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = range_hashes(running_sums(block.data) if sums is None else sums, starts, stops)
    return Words(starts, stops, hashes, np.searchsorted(starts, block.offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs start.

    A text with fewer words, but at least one, has its whole sequence as one run.
    """
    counts = np.diff(words.texts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(starts[-1]) + np.repeat(words.texts[:-1] - starts[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        within = length > k
        step = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(at) else out
        out = np.where(within, mix(out * np.uint64(_BASE) + step), out)
    return out, starts
