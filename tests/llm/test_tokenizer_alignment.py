"""Alignment of two tokenizers against a plain version of its definition, on made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lexistream.llm import tokenizer_alignment
from lexistream.llm.piece_codec import default_model
from lexistream.llm.tokenizer_alignment import align, byte_level_tokens, default_byte_level, piece_tokens

COLUMNS = "id long, text string, n_links string, block int"


def expected(texts: list[str | None]) -> list[tuple]:
    a_model = Tokenizer.from_file(default_byte_level())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    a_bytes, b_bytes = byte_level_tokens(a_model.get_vocab()), piece_tokens(b_model)
    documents = []
    for text in texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if b"".join(a_bytes[i] for i in a) != (" " + text).encode() if text else False:
            a = b = []
        if text and b"".join(b_bytes[i] for i in b) != (" " + text).encode():
            a = b = []
        spans = []
        for ids, spelled in ((a, a_bytes), (b, b_bytes)):
            ends = [sum(len(spelled[i]) for i in ids[: k + 1]) for k in range(len(ids))]
            spans.append([(i, end - len(spelled[i]), end) for i, end in zip(ids, ends)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        groups, low = [], 0
        for high in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans))
            low = high
        documents.append((len(a), len(b), groups, links))
    counts = Counter(pair for d in documents for pair in set(d[3]))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for n_a, n_b, groups, links in documents
    ]


@pytest.mark.parametrize("small", [True, False])
def test_alignment_equals_its_definition(spark, monkeypatch, small):
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_BYTES", 5000)
    if not small:
        monkeypatch.setattr(tokenizer_alignment, "BROADCAST_ROWS", 0)
    rng = random.Random(2)
    parts = ["the ", "reader", "  ", "\n", "1234", "日本語", "é", "🙂", "un", "believ", "able", "<|endoftext|>", "</s>", "don't", "\t", "x" * 40, "。"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", " ", "\n\n", "a▁b", "word " * 3000, *texts[:20]]
    rows = spark.createDataFrame([(i % 140, t, "given", 5) for i, t in enumerate(texts)], COLUMNS).repartition(5)
    wanted = sorted((i % 140, t or "", *e) for (i, t), e in zip(enumerate(texts), expected(texts)))
    found = align(rows, default_byte_level(), default_model(), digests=True).collect()
    assert {r.block for r in found} == {5}  # an input column of this name passes through
    values = lambda r: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
    assert sorted((r.id, r.text or "", *values(r)) for r in found) == wanted
    listed = align(rows, default_byte_level(), default_model()).collect()
    values = lambda r: (len(r.a_ids), len(r.b_ids), len(r.a_counts), r.n_links, r.n_best, r.count_sum, written(r))
    assert sorted((r.id, r.text or "", *values(r)) for r in listed) == wanted


def written(row) -> str:
    """The digest of a row's groups, from its lists."""
    ids, groups = [iter(row.a_ids), iter(row.b_ids)], []
    for counts in zip(row.a_counts, row.b_counts):
        groups.append("|".join(",".join(str(next(side)) for _ in range(n)) for side, n in zip(ids, counts)))
    return hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("digests", [True, False])
def test_an_empty_table_gives_no_rows(spark, digests):
    assert align(spark.createDataFrame([], COLUMNS), default_byte_level(), default_model(), digests=digests).count() == 0


def test_later_steps_keep_little_of_the_tokenizers():
    with open(default_byte_level(), encoding="utf-8") as a_file, open(default_model(), "rb") as b_file:
        spellings = tokenizer_alignment.tokenizers(a_file.read(), b_file.read())[2:4]
    for spelling in spellings:
        kind = tokenizer_alignment.id_type(spelling.lengths)
        ids, counts = np.array([0, len(spelling.lengths) - 1, 7]), np.array([2, 0, 1])
        column = tokenizer_alignment.packed(ids, counts, kind)
        assert [len(row) for row in column.to_pylist()] == [4, 0, 2]  # two bytes for each id
        assert [x.tolist() for x in tokenizer_alignment.unpacked(column, kind)] == [ids.tolist(), counts.tolist()]
    assert list(tokenizer_alignment.by_block(iter([]))) == []
    assert tokenizer_alignment.tokenizers.cache_info().currsize == 0
