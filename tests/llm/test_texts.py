"""Operators that read whole texts, on small rows made up for the tests, odd ones among them."""

import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lexistream.llm import decontaminate, language, license_scan, personal_data, piece_codec, quality

ODD = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "。…"), (-5, "é" * 70_000), (-6, "a▁b  c\u0000\t 日本 "), (-7, "a▁b  c\u0000\t 日本 ")]


@pytest.fixture
def docs(spark):
    return lambda rows: spark.createDataFrame([*rows, *ODD], "doc_id long, text string").withColumn("score", F.lit("own"))


def test_ids_and_texts_equal_the_librarys(docs):
    rows = [(1, "Hello world, hello  World"), (2, "   three spaces"), (3, "x" * 200 + " 🙂 end ")]
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = piece_codec.encode_decode(docs(rows), piece_codec.default_model()).collect()
    assert len(found) == len(rows) + len(ODD)
    for row in found:
        ids = pieces.encode(row.text or "", add_eos=True)
        assert (row.ids, row.decoded, row.score) == (ids, pieces.decode(ids), "own")


def test_licences_are_found_whole_changed_and_by_name(docs):
    free = "permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files"
    rows = [(1, "x Released under the MIT License. MIT license"), (2, f"so {free} end"), (3, "the license of mit"), (4, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs(rows)).collect()}
    assert [(p.label, p.start) for p in found[1].phrases] == [("mit", 4), ("mit", 6)]
    assert {s.label for s in found[2].spans} == {"mit"} and found[2].spans[0].start == 1
    assert not found[3].phrases and not found[3].spans
    assert "cc-by-nc" in {s.label for s in found[4].spans}
    assert found[-1].n_words == 0 and found[-5].n_words == 1


def test_personal_data_patterns_and_learned_keys(docs):
    noise = lambda k: f"word number {k} of some text and token = \"{k * 7919:032x}\" then more words"
    field = personal_data.train([noise(k) for k in range(60)])
    text = "mail a.b@mail.example.com, 10.0.0.256 10.0.0.255 card 4111 1111 1111 1111 call +1 (212) 555-0100 or token = \"00000000000000000000000000abcdef\" end"
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs([(1, text)]), field).collect()}
    cut = lambda spans: [(s.kind, text[s.start : s.end]) for s in spans]
    expected = [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert cut(found[1].pattern_spans) == expected
    assert ("key", "00000000000000000000000000abcdef") in cut(found[1].spans)
    assert all(not found[i].spans for i, _ in ODD)


def test_other_spellings_are_found_with_their_kind():
    # Made-up personal data, none of it in the training texts.
    def write(rng, phone, card, ip):
        words = lambda: " ".join(rng.choices("we met near the old station and talked about some of those plans".split(), k=8))
        return f"{words()} call {phone} {words()} pay with {card} {words()} server {ip} {words()} in {rng.randint(1900, 2030)} {words()}"

    def valid(rng):
        start = "".join(rng.choices("0123456789", k=15))
        return next(start + d for d in "0123456789" if personal_data.luhn(start + d))

    def texts(seed, phone, card, ip):
        rng = random.Random(seed)
        for _ in range(80):
            number = [rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)]
            digits = valid(rng)
            yield write(rng, phone.format(*number), card.join(digits[i : i + 4] for i in (0, 4, 8, 12)), ip.join(str(rng.randint(1, 255)) for _ in range(4)))

    field = personal_data.train([*texts(1, "+1 ({}) {}-{}", " ", "."), *texts(2, "+44 {} {} {}", "-", ".")])
    found = {kind: 0 for kind in ("phone", "card", "ip")}
    for text in texts(3, "{}-{}-{}", ".", " . "):
        base, spans = personal_data.all_spans(text, field)
        assert not {"phone", "card", "ip"} & {kind for kind, _, _ in base}
        for kind, before in (("phone", "call "), ("card", "pay with "), ("ip", "server ")):
            found[kind] += any(s[0] == kind and text[: s[1]].endswith(before) for s in spans)
    assert min(found.values()) >= 64


def test_personal_data_in_very_long_texts_takes_seconds(docs):
    field = personal_data.train(["call +1 (212) 555-0100 or 10.0.0.1 now"] * 5)
    for text in ("7" * 3_000_000, "x7y" * 1_000_000, "0" * 5000 + "1.2.3." + "0" * 5000 + "4"):
        start = time.monotonic()
        base, _ = personal_data.all_spans(text, field)
        assert time.monotonic() - start < 60
        assert [s[0] for s in base] == (["ip"] if "." in text else [])


def test_quality_and_language_on_texts_kept_from_training(docs):
    rng = random.Random(3)
    words = {"en": "the and of that with this from were house water".split(), "de": "der und das nicht mit auch wasser haus sich eine".split()}
    write = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(40))
    good, bad = [write("en") for _ in range(60)], [write("de").replace(" ", "!! ") for _ in range(60)]
    model = quality.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    scored = quality.score_documents(docs(list(enumerate(good[40:] + bad[40:]))), model).collect()
    assert all((r.score > 0.5) == (r.doc_id < 20) for r in scored if r.doc_id >= 0) and all(0 <= r.score <= 1 for r in scored)
    field = language.train([write(lang) for lang in ("en", "de") for _ in range(40)], ["en"] * 40 + ["de"] * 40)
    mixed = " ".join([write("en"), write("de"), write("de")])
    found = {r.doc_id: r for r in language.detect_languages(docs([(1, write("en")), (2, write("de")), (3, mixed)]), field).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, -1, -2, -3, -4)] == ["en", "de", "de", "und", "und", "und", "und"]
    assert found[3].lang_shares["en"] == pytest.approx(1 / 3, abs=0.1)


def test_a_quality_model_is_trained_in_a_task(spark, monkeypatch):
    """Texts and their features stay out of the driver; only the model comes back."""
    monkeypatch.setattr(quality, "train", lambda texts, labels: (np.array([os.getpid(), *map(int, texts), *labels], np.float32), 0.5))
    rows = spark.createDataFrame([(5, "3", 1), (2, "1", 0), (9, "4", 0), (4, "2", 1), (1, None, 1), (3, "0", None)], "key long, text string, label int").repartition(4)
    pulls, bias = quality.fit(rows, limit=3)
    assert pulls[1:].tolist() == [1, 2, 3, 0, 1, 1] and bias == 0.5
    assert pulls[0] != os.getpid()
    assert not quality.fit(rows.where("key > 9"))[0].any()


def test_leaks_are_found_whole_and_paraphrased(spark, docs):
    rng = random.Random(5)
    prose = lambda size: [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(3000)}" for _ in range(size)]
    items = [prose(40) for _ in range(5)]
    changed = [w for i, w in enumerate(items[1]) if i % 6]
    rows = [(1, " ".join(prose(90) + items[0] + prose(70))), (2, " ".join(prose(33) + changed + prose(50))), (3, " ".join(prose(300)))]
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert decontaminate.find_leaks(nothing, benchmark).collect() == []


@pytest.mark.parametrize("rare", [0, 1, 2, 3])
def test_leaks_of_common_words_are_found(spark, docs, rare):
    rng = random.Random(rare)
    common = [f"c{i}" for i in range(150)]
    prose = lambda size: [rng.choice(common) for _ in range(size)]
    items = [prose(size - rare) + [f"rare{size}x{k}" for k in range(rare)] for size in (9, 19, 41, 75)]
    for item in items:
        rng.shuffle(item)
    rows = [(i, " ".join(prose(200 + 7 * i) + (items[i] if i < len(items) else []) + prose(150))) for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(docs(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.share == 1} == {(i, i) for i in range(len(items))}


def test_short_leaks_are_found_word_for_word(spark, docs):
    rng = random.Random(3)
    words = lambda size: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(size)]
    items = [words(size) for size in (4, 5, 6, 7, 7, 3)]
    items[4] = items[3][:4] + items[4][4:]  # two items that start alike
    texts = [" ".join(words(60) + item + words(30)) for item in items]
    # Items as whole texts, one in two halves, one cut off by the text's end, one that stands twice.
    texts += [" ".join(items[0]), " ".join(items[2][:3] + ["z"] + items[2][3:]), " ".join(words(9) + items[3][:6]), " ".join(items[1] + items[1])]
    benchmark = spark.createDataFrame([(i, " ".join(x).upper() + "?") for i, x in enumerate(items)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.near_word) for r in decontaminate.find_leaks(docs(list(enumerate(texts))), benchmark).collect())
    plain = [(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if len(x) > 3 and f" {' '.join(x)} " in f" {t} "]
    assert [(d, i) for d, i, _ in found] == plain == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (6, 0), (9, 1)]
    assert all(texts[d].split()[place : place + len(items[i])] == items[i] for d, i, place in found)
