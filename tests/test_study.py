"""Flashcards survive their text files, and gaps add up to all uncovered characters."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from lexistream.plans import analysis, study
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace
from tests.compare import spark_rows


def test_cards_read_back_unchanged(spark):
    # Made-up fields with quotes, delimiters, line breaks, padding and missing values.
    odd = ["", None, '"', '""', 'a"b"', "a,b", "a\tb", "a;b", "one\ntwo", "one\r\ntwo", "\r", " padded ", "\\", '\\"', "\\N", "null", "#", "　"]
    rows = [(str(i), a, b, a, b, a, b, i, datetime(2026, 1, 1, 0, 0, 0, 1000 * i)) for i, (a, b) in enumerate((a, b) for a in odd for b in odd)]
    cards = spark.createDataFrame(rows, study.CARD).repartition(3)
    for delimiter in ("\t", ",", ";"):
        path = f"{new_workspace(spark, 'test_cards')}/cards"
        study.write_cards(cards, path, delimiter)
        assert spark_rows(study.read_cards(spark, path, delimiter)) == spark_rows(cards)


def test_gap_lengths_add_up_to_all_uncovered_characters(spark, data_root):
    d = os.path.join(data_root, "odd")
    surfaces = read_table(spark, d, "lexicon").select("surface")
    single = analysis.tokenize_sentences_job(spark, d).join(surfaces, "surface", "left_anti")
    total = study.lexicon_gaps_job(spark, d).agg(F.sum(F.length("gap") * F.col("n_occurrences"))).first()[0]
    assert total == single.count() > 0


def test_sites(spark):
    urls = {"https://A.example/x": "a.example", "http://b.example?q": "b.example", "x://C#d://e": "c", "no scheme": "", None: "", "": "", "ÄB://Ä/": "Ä", "\n://h/": "h"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", study.site(F.col("url")).alias("site")).collect()
    assert {r["url"]: r["site"] for r in rows} == urls


def test_examples_are_the_shortest_sentences(spark):
    """Made-up sentences; texts go with the chosen sentences only, not with each of their words."""
    atoms = "array<struct<surface: string, lemma: string>>"
    rows = [("b", "xx", 2, [("x1", "x"), ("x2", "x")]), ("a", "xy", 2, [("y", "y"), ("x3", "x")]), ("c", "y", 1, [("y2", "y")]), ("d", "", 0, [("z", "z")])]
    analyzed = spark.createDataFrame(rows, f"id string, text string, n_chars int, atoms {atoms}")
    lemmas = spark.createDataFrame([("x",), ("y",), ("none",)], "lemma string")
    got = study.shortest_examples(analyzed, lemmas)
    assert {tuple(r) for r in got.collect()} == {("x", "a", "xy", "x3"), ("y", "c", "y", "y2")}
    assert "text" not in "".join(line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in line)


def test_words_met_again_are_analyzed_once(spark, data_root):
    plan = study.words_remembered_job(spark, os.path.join(data_root, "odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and "posted_events" not in plan


def test_words_are_due_after_their_usual_gap(spark):
    day = 86_400_000
    # Made-up look-ups: days of each word.
    looked_up = {"often": [0, 2, 4, 4, 6], "rarely": [0, 9], "once": [9], "today": [10], "later": [11], "": [1]}
    rows = [("u", lemma, d * day + i) for lemma, days in looked_up.items() for i, d in enumerate(days)] + [(None, "often", 0), ("u", "never", None)]
    due = study.reviews_due(spark.createDataFrame(rows, "user_id string, lemma string, ts long"), date(1970, 1, 11))
    assert {(r["lemma"], r["n_days"], r["interval_days"], r["days_overdue"]) for r in due.collect()} == {("often", 4, 2, 2), ("once", 1, 1, 0)}
