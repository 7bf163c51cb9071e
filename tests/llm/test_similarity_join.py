import random
import re

import pytest

from lexistream.llm import similarity_join
from lexistream.llm.components import connected_components
from lexistream.llm.line_dedup import remove_repeated_lines
from lexistream.llm.similarity_join import Bands, near_duplicates


def grouped_by_hand(docs, words, percent):
    """Every pair compared."""
    sets, root = [], list(range(len(docs)))
    for _, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = [tuple(found[i : i + words]) for i in range(len(found) - words + 1)]
        sets.append(set(runs) or ({tuple(found)} if found else set()))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return sorted((docs[i][0], len(sets[i]), docs[top(i)][0]) for i in range(len(docs)))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 512), (5, 80, 512), (5, 80, 3)])
def test_groups_equal_those_of_comparing_every_pair(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(similarity_join, "BLOCK_MEMBERS", block)
    rng = random.Random(words)
    docs = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "a b"), (5, "a  B"), (6, "a b c"), (7, " \t\n ")]
    for size in (8, 9, 10, 11, 20, 60, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(12):  # edits that lie around the threshold
            own = list(base)
            for _ in range(rng.randrange(1 + size // 20 + 1)):
                own[rng.randrange(size)] = f"x{rng.randrange(9)}"
            docs.append((len(docs), " ".join(own)))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), words=words, percent=percent)
    assert sorted(map(tuple, found.collect())) == grouped_by_hand(docs, words, percent)


def test_no_documents_make_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_loops_and_repeats(spark):
    links = [(i, i + 1) for i in range(30)] + [(40, 41), (41, 40), (50, 50), (61, 60), (62, 60), (62, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 31)} | {(41, 40), (61, 60), (62, 60)}


def test_repeated_passages_go_and_single_lines_stay(spark):
    docs = [
        (1, "a\nb\nc\nd", "x"),
        (2, "q\nb\nc\nd\nr", None),
        (3, "a\nb\nc\nd", "y"),
        (4, "b\nc", None),
        (5, None, None),
        (6, "", None),
        (7, "m\nm\nm\nm\nm", None),
        (8, "\n\n\n\n", None),
        (None, "k\na\nb\nc", None),
    ]
    rows = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string, n_removed string")).collect()
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows}
    # A null key sorts first, so its window "a b c" is the one that stays.
    assert found == {
        None: ("k\na\nb\nc", 4, 0),
        1: ("d", 4, 3),
        2: ("q\nr", 5, 3),
        3: ("", 4, 4),
        4: ("b\nc", 2, 0),
        5: (None, 0, 0),
        6: ("", 1, 0),
        7: ("m\nm\nm", 5, 2),
        8: ("\n\n\n\n", 5, 0),
    }


def test_repeated_passages_on_one_long_line_go(spark):
    passage = " ".join(f"Sentence {k} of a passage that several documents have in common." for k in range(5))
    own = "This document has its own"
    names = [(k, f"Document {k} says at some length, and in words of its own {k}, that J. R. R. Tolkien wrote number {k}.") for k in (5, 6)]
    docs = [(1, f"one\n{passage}\nend"), (2, f"two\n{own} start. {passage} {own} end.\nlast"), (3, passage), (4, f"x\n{passage} More.\n\ny")]
    rows = remove_repeated_lines(spark.createDataFrame(docs + names, "doc_id long, text string")).collect()
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in rows}
    assert [found.pop(k) for k, _ in names] == [(text, 1, 0) for _, text in names]
    assert found == {1: (docs[0][1], 3, 0), 2: (f"two\n{own} start. {own} end.\nlast", 3, 0), 3: ("", 1, 1), 4: ("x\nMore.\n\ny", 4, 0)}


def test_thresholds_that_could_miss_pairs_are_refused():
    Bands(67)
    with pytest.raises(ValueError):
        Bands(60)
