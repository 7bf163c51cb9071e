"""Group documents whose sets of word shingles overlap enough, without missing a pair.

Two documents link when the Jaccard similarity of their sets reaches a
threshold; groups are what links connect.

Documents are compared in tiles.  Sets of similar size (a band) are cut into
parts by a hash of their shingles, into so many parts that two sets over the
threshold have at least one non-empty part in common.  A tile holds the sets of
a band that agree in one part.  Inside a tile, small bitmaps go first: a
shingle flips one bit, so the bits in which two bitmaps differ bound the
overlap from above.  Sets that may still link gather in clusters, and there
their sorted shingle arrays are intersected.

A tile or cluster of any size is worked off in pairs of bounded blocks.  Equal
sets are one member, however many documents have them.  A link inside a
cluster is not looked for when other links already connect its ends, so large
groups of near copies cost far fewer comparisons than they have pairs.

Shingles and whole sets are told apart by 64-bit hashes.  Tiles with more than one
set are found by 32-bit hashes of the sets, so about one in four billion links
between two sets that share tiles with no third is lost.

Defined cases: null and empty texts have an empty set and link with nothing.  A
text with fewer words than a shingle has its whole sequence as its only one.
Rows that repeat a key count as documents of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.batches import map_texts
from lexistream.llm.bytewords import mix, shingles, split_words, text_blocks
from lexistream.llm.components import connected_components
from lexistream.llm.tables import load, stored, with_small

#: Words in a shingle, and the least similarity of near duplicates in percent.
WORDS, PERCENT = 5, 80

#: Members and bytes of text that a block of a tile or cluster holds at most on average.
BLOCK_MEMBERS, BLOCK_TEXT = 512, 4_000_000
_BAND_GROWTH = 1.5


class Bands:
    """Size bands, and the number of parts that sets of each band are cut into."""

    def __init__(self, percent: int):
        self.percent, self.lows, self.parts, self.spare = percent, [], [], []
        low = math.ceil(percent / (100 - percent)) if percent < 100 else 1 << 40
        while low < 1 << 40:
            high = max(low + 1, int(low * _BAND_GROWTH))
            # Sets over the threshold, the smaller one in this band, differ in so many shingles at most.
            differ = (high - 1) * (100 - percent) // percent
            # So many parts may be empty before a set needs the band's common tile.
            spare = 1
            for _ in range(20):
                spare = math.ceil(1 + 1.3 * (differ + 1 + spare) * math.exp(-low / (differ + 1 + spare)))
            spare = spare if spare < differ + 5 else 1
            self.lows.append(low)
            self.parts.append(differ + 1 + spare)
            self.spare.append(spare)
            low = high
        if any(percent * low <= 100 * (below - 1) for below, low in zip(self.lows[1:], self.lows[2:])):
            raise ValueError(f"sets that are {percent} % alike can differ too much in size; take a higher threshold")
        self.lows, self.parts, self.spare = np.array(self.lows, np.int64), np.array(self.parts, np.int64), np.array(self.spare, np.int64)

    def tiles(self, values: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Tile numbers of each set; ``values`` are all shingles, ``owners`` the sets they belong to."""
        band = np.searchsorted(self.lows, sizes, "right") - 1
        found: list[list[np.ndarray]] = [[] for _ in sizes]
        for lower in (0, 1):
            at = band - lower
            # A set also meets the band below if a set there can be its smaller partner.
            used = (at >= 0) & ((lower == 0) | (self.percent * sizes <= 100 * (self.lows[np.maximum(band, 0)] - 1)))
            if not used.any():
                continue
            at = np.maximum(at, 0)
            parts = np.where(used, self.parts[at], 0)
            base = np.cumsum(parts) - parts
            own = used[owners]
            value, owner = values[own], owners[own]
            slot = base[owner] + (mix(value) % parts[owner].astype(np.uint64)).astype(np.int64)
            content, filled = np.zeros(parts.sum(), np.uint64), np.zeros(parts.sum(), bool)
            np.add.at(content, slot, mix(value + np.uint64(0x632BE59BD9B4E019)))
            filled[slot] = True
            place = np.arange(len(content)) - np.repeat(base, parts) + np.repeat(at << 40, parts)
            keys = mix(content + mix(place.astype(np.uint64)))
            for i in np.flatnonzero(used):
                mine = slice(base[i], base[i] + parts[i])
                found[i].append(keys[mine][filled[mine]])
                if parts[i] - filled[mine].sum() > self.spare[at[i]]:
                    found[i].append(mix(np.array([(int(at[i]) << 40) + (1 << 39)], np.uint64)))
        return [np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in found]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """Sorted arrays of the distinct shingles of each text, a block of texts at a time."""
    for block in text_blocks(texts):
        values, starts = shingles(split_words(block), words)
        yield [np.unique(values[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]


def bitmaps(sets: list[np.ndarray]) -> list[bytes]:
    """A bitmap for each set, with two to four bits for every shingle; each shingle flips one."""
    sizes = np.array([len(s) for s in sets])
    bits = np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1, 8)
    out = [b""] * len(sets)
    for power in np.unique(bits).tolist():
        chosen = np.flatnonzero(bits == power)
        place = (np.concatenate([sets[i] for i in chosen]) >> np.uint64(64 - power)).astype(np.int64)
        flips = np.bincount((np.repeat(np.arange(len(chosen)), sizes[chosen]) << power) + place, minlength=len(chosen) << power) & 1
        for i, row in zip(chosen.tolist(), np.packbits(flips.astype(np.uint8).reshape(len(chosen), -1), 1), strict=True):
            out[i] = row.tobytes()
    return out


def of_one_width(maps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of words, the longer ones folded to the width of the shortest."""
    width = min(map(len, maps))
    out = np.empty((len(maps), width), np.uint8)
    for i, row in enumerate(maps):
        row = np.frombuffer(row, np.uint8)
        if len(row) > width:
            row = np.packbits(np.bitwise_xor.reduce(np.unpackbits(row).reshape(width * 8, -1), 1))
        out[i] = row
    return out.view(np.uint64)


def set_id(values: np.ndarray) -> int:
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))]))[:1].view(np.int64)[0])


def sketches(docs: DataFrame, words: int, percent: int, text: str, keep: list[str]) -> DataFrame:
    """Add ``n_shingles``, ``set_id`` (null for an empty set), ``bitmap`` and ``tiles``."""
    bands = Bands(percent)

    def compute(texts: pa.Array) -> list:
        out: list[list] = [[], [], [], []]
        for sets in shingle_sets(texts, words):
            sizes = np.array([len(s) for s in sets])
            out[0] += sizes.tolist()
            out[1] += [set_id(s) if len(s) else None for s in sets]
            out[2] += bitmaps(sets)
            out[3] += bands.tiles(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), sizes)
        return out

    return map_texts(docs, text, "n_shingles long, set_id long, bitmap binary, tiles array<long>", lambda: compute, keep)


def in_blocks(members: DataFrame, group: str, blocks) -> DataFrame:
    """Repeat each member for every pair of its group's blocks that it takes part in.

    Adds ``block`` and the pair (``one``, ``two``), and sorts each partition by pair.
    """
    count = F.greatest(blocks.cast("int"), F.lit(1))
    return (
        members.withColumn("blocks", count)
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
        .drop("other", "blocks")
        .repartition(group, "one", "two")
        .sortWithinPartitions(group, "one", "two")
    )


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal ``keys`` from sorted batches, each run whole."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        edges = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
        for first, last in zip([0, *edges[:-1]], edges, strict=False):
            yield batch.slice(first, last - first)
        rest = batch.slice(edges[-1] if len(edges) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def connect(sizes: np.ndarray, bitmaps: list[bytes], percent: int, sets: list[np.ndarray] | None, blocks: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links, as pairs of positions, that connect whatever the bitmaps, or with ``sets`` the exact overlaps, allow to connect.

    With ``blocks`` only members of different blocks are compared.  Members that
    links inside their own block connect count as one, so two blocks of a large
    group of near copies give one link, not one for each member.
    """
    maps, waiting = of_one_width(bitmaps), np.ones(len(sizes), bool)
    part = np.arange(len(sizes))
    if blocks is not None:
        for block in np.unique(blocks):
            # Widths of bitmaps are those of the block alone, as where its own links are found.
            own = np.flatnonzero(blocks == block)
            for a, b in connect(sizes[own], [bitmaps[i] for i in own], percent, sets and [sets[i] for i in own]):
                part[own[b]] = part[own[a]]
    for seed in range(len(sizes)):
        if not waiting[seed]:
            continue
        reached = np.flatnonzero(part == part[seed]).tolist()
        waiting[reached] = False
        while reached:
            at = reached.pop()
            near = np.flatnonzero(waiting & (blocks != blocks[at])) if blocks is not None else np.flatnonzero(waiting)
            total = sizes[near] + sizes[at]
            most = (total - np.bitwise_count(maps[near] ^ maps[at]).sum(1, dtype=np.int64)) // 2
            near = near[100 * most >= percent * (total - most)]
            if sets is not None and len(near):
                lengths = sizes[near]
                values = np.concatenate([sets[i] for i in near])
                place = np.minimum(np.searchsorted(sets[at], values), len(sets[at]) - 1)
                shared = np.add.reduceat((sets[at][place] == values).astype(np.int64), np.cumsum(lengths) - lengths)
                near = near[100 * shared >= percent * (lengths + sizes[at] - shared)]
            if not len(near):
                continue
            parts, first = np.unique(part[near], return_index=True)
            more = near if blocks is None else np.flatnonzero(np.isin(part, parts))
            waiting[more] = False
            reached += more.tolist()
            yield from ((at, i) for i in near[first].tolist())


def links_of(group: pa.RecordBatch, sizes: np.ndarray, bitmaps: list[bytes], percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links between the sets of one pair of blocks."""
    ids = group["set_id"].to_pylist()
    blocks = group["block"].to_numpy() if group["one"][0] != group["two"][0] else None
    return [(ids[a], ids[b]) for a, b in connect(sizes, bitmaps, percent, sets, blocks)]


def link_schema(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's ``key``, ``n_shingles`` and ``component_id``, the smallest key of its group."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    sketched = stored(sketches(source, words, percent, "text", ["key", "digest"]), "similarity")

    # Nearly all tiles hold one set. Finding the others takes the widest shuffle, so it carries as little as it can.
    in_tiles, mark = sketched.select("set_id", F.explode("tiles").alias("tile")), F.hash("set_id")
    shared = in_tiles.groupBy("tile").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low != high").select("tile")
    hashed = F.xxhash64("set_id")
    tiles = with_small(in_tiles, stored(shared, "similarity"), "tile").groupBy("tile")
    tiles = tiles.agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("n"), F.sum(F.shiftright(hashed, 32)).alias("s"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)).alias("t")
    )
    # Near copies agree in many parts: of tiles with the same members, one is enough.
    tiles = stored(tiles.groupBy("low", "high", "n", "s", "t").agg(F.min("tile").alias("tile")).select("tile", "n"), "similarity")
    members = with_small(sketched.select("set_id", "n_shingles", "bitmap", F.explode("tiles").alias("tile")), tiles, "tile")
    members = in_blocks(members.dropDuplicates(["tile", "set_id"]), "tile", F.ceil(F.col("n") / BLOCK_MEMBERS))

    def compare_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for group in grouped(batches, ["tile", "one", "two"]):
            links += links_of(group, group["n_shingles"].to_numpy(), group["bitmap"].to_pylist(), percent)
            if len(links) > 100_000:
                yield link_schema(links)
                links = []
        yield link_schema(links)

    clusters = connected_components(members.mapInArrow(compare_bitmaps, "a long, b long"))
    clusters = clusters.select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    clusters = stored(clusters.union(clusters.select("cluster", "cluster")).distinct(), "similarity")
    chosen = with_small(sketched.select("set_id", "digest"), clusters, "set_id").groupBy("set_id", "cluster").agg(F.min("digest").alias("digest"))
    texts = with_small(source.select("digest", "text"), stored(chosen, "similarity"), "digest").dropDuplicates(["set_id"])
    texts = stored(texts, "similarity")
    sizes = texts.groupBy("cluster").agg(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum(F.octet_length("text")) / BLOCK_TEXT).alias("size"))
    texts = in_blocks(texts.join(sizes, "cluster"), "cluster", F.ceil("size"))

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ["cluster", "one", "two"]):
            sets = [s for block in shingle_sets(group["text"], words) for s in block]
            sizes = np.array([len(s) for s in sets])
            yield link_schema(links_of(group, sizes, bitmaps(sets), percent, sets))

    linked = connected_components(texts.mapInArrow(compare_sets, "a long, b long")).select(F.col("node").alias("set_id"), "root")
    rows = sketched.select("key", "n_shingles", "set_id").join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    # Stored first: the join then reads plain rows, and can split those of a large group.
    return with_small(rows, stored(groups, "similarity"), "root", "left").select(F.col("key").alias(key), "n_shingles", F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles, directly or through others."""
    return near_duplicates(load(spark, data_dir, "documents"), words=3, percent=90)
