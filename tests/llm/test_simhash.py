"""Fingerprints and their groups against plain versions, on made-up texts."""

import random
import re

import numpy as np
import xxhash

from lexistream.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    """For each fingerprint, the first position that links of at most three bits reach."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["Word", "été", "K", "漢字", "a b", "the", *(f"w{i}" for i in range(400))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    long = rng.choices(vocabulary, k=600)
    texts += [" ".join([*long[:i], "changed", *long[i + 1 :]]) for i in range(0, 600, 4)]
    texts += [None, "", " \t", "one", "ONE\n", "two words", *texts[:10]]
    found = simhash.group_by_fingerprint(spark.createDataFrame([*enumerate(texts)], "id long, text string").repartition(4), "id")
    found = sorted((r.id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in found.collect())
    prints = [*map(plain_fingerprint, texts)]
    assert found == [*zip(range(len(texts)), prints, groups(prints))]
    assert max(np.bincount([f[2] for f in found])) > 100  # the changed copies


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    prints = {0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(50))}
    for start in [*prints][:10]:
        prints |= {start ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(30)}
    monkeypatch.setattr(simhash, "BLOCK", 7)
    ordered = sorted(prints)
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in ordered], "fingerprint long")).collect()
    root, wanted = {p: p for p in ordered}, groups(ordered)
    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
        low, high = sorted((root[a], root[b]))
        root = {p: low if r == high else r for p, r in root.items()}
    assert [root[p] for p in ordered] == [ordered[i] for i in wanted]


def test_an_empty_table_gives_no_rows(spark):
    assert simhash.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string, fingerprint int")).count() == 0
