"""Learners' words in context: examples, flashcards, words remembered or due for review, hard sites and dictionary gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.functions.time import event_time, utc_day_of_millis
from lexistream.operators.checks import check_store
from lexistream.operators.gate import latest_gated_sentences
from lexistream.operators.recommend import latest_lists
from lexistream.plans.analysis import ATOMS_SQL, MORPHEMES_SQL, current_accepted, explode_all_atoms, tokenizer_for, with_atoms
from lexistream.plans.dashboard import CHECK_STORE_SQL
from lexistream.plans.ingest import LATEST_SENTENCE_SQL
from lexistream.plans.interactions import tapped_atoms, tapped_checks
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace


# ---------------------------------------------------------------- dictionary gaps


def lexicon_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings in sentences that the dictionary doesn't cover, with their frequency and an example."""
    tokenizer = tokenizer_for(spark, data_dir)
    sentences = current_accepted(read_table(spark, data_dir, "posted_events"))
    gaps = sentences.select("id", F.explode(tokenizer.gaps(F.col("text"))).alias("gap"))
    per_sentence = gaps.groupBy("gap", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_sentence.groupBy("gap").agg(F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_sentences"), F.min("id").alias("example_id"))


# ---------------------------------------------------------------- examples of recommended words


def shortest_examples(analyzed: DataFrame, lemmas: DataFrame) -> DataFrame:
    """For each of the lemmas the shortest sentence that has it, and how it is written there.

    ``analyzed`` has (id, text, n_chars, atoms).  Of equally short sentences the
    one with the smallest id is taken.  Texts join only the sentences chosen, for
    a text that went with each of its words would grow with its length squared.
    """
    words = explode_all_atoms(analyzed, keep=("n_chars",)).select("id", "n_chars", "atom_idx", "surface", "lemma").join(lemmas, "lemma", "left_semi")
    fewest = words.groupBy("lemma").agg(F.min("n_chars").alias("n_chars"))
    first = words.join(fewest, ["lemma", "n_chars"]).groupBy("lemma").agg(F.min(F.struct("id", "atom_idx", "surface")).alias("first"))
    examples = first.select("lemma", F.col("first.id").alias("id"), "first.surface").join(analyzed.select("id", "text"), "id")
    return examples.select("lemma", F.col("id").alias("example_id"), F.col("text").alias("example"), "surface")


def recommendation_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example sentence for each word on a learner's current recommendation list."""
    lists = latest_lists(read_table(spark, data_dir, "rec_history"))
    listed = lists.select("user_id", F.explode("recs.lemma").alias("lemma")).where("lemma is not null").distinct()
    corpus = f"{new_workspace(spark, 'recommendation_examples')}/analyzed"
    sentences = with_atoms(current_accepted(read_table(spark, data_dir, "posted_events")), tokenizer_for(spark, data_dir))
    sentences.select("id", "text", F.length("text").alias("n_chars"), "atoms").write.parquet(corpus)
    examples = shortest_examples(spark.read.parquet(corpus), listed.select("lemma").distinct())
    return listed.join(examples, "lemma", "left").select("user_id", "lemma", "example_id", "example", "surface")


# ---------------------------------------------------------------- flashcards

CARD = T.StructType(
    [
        *(T.StructField(c, T.StringType()) for c in ("user_id", "lemma", "surface", "reading", "pos_en", "conjugation", "sentence")),
        T.StructField("n_checks", T.LongType()),
        T.StructField("last_checked", T.TimestampType()),
    ]
)
#: Quotes around every field keep delimiters, line breaks and empty texts; NULL is a lone U+0001.
_TEXT_FILE = {"header": True, "escape": '"', "nullValue": "\u0001", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def flashcards(posted: DataFrame) -> DataFrame:
    """One card per learner and looked-up word, with its newest check and the sentence of that check."""
    store = check_store(posted, ["user_id", "lemma", "surface", "reading", "pos_en", "conjugation", "sentence_id", "ts"])
    own = store.where("user_id is not null and lemma != ''")
    newest = F.max_by(F.struct("surface", "reading", "pos_en", "conjugation", "sentence_id", "ts"), F.struct("ts", "id"))
    cards = own.groupBy("user_id", "lemma").agg(F.count(F.lit(1)).alias("n_checks"), newest.alias("newest"))
    texts = latest_gated_sentences(posted).where("status = 'accepted'").select(F.col("id").alias("sentence_id"), F.col("text").alias("sentence"))
    cards = cards.select("user_id", "lemma", "newest.*", "n_checks").join(texts, "sentence_id", "left")
    return cards.withColumn("last_checked", event_time(F.col("ts"))).select(CARD.names)


def write_cards(cards: DataFrame, path: str, delimiter: str = "\t") -> None:
    """Write cards as delimited text files that a spaced-repetition program can import."""
    cards.write.csv(path, sep=delimiter, quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_TEXT_FILE)


def read_cards(spark: SparkSession, path: str, delimiter: str = "\t") -> DataFrame:
    return spark.read.schema(CARD).csv(path, sep=delimiter, multiLine=True, **_TEXT_FILE)


def flashcard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flashcards as text files and read them back."""
    path = f"{new_workspace(spark, 'flashcard_export')}/cards"
    write_cards(flashcards(read_table(spark, data_dir, "posted_events")), path)
    return read_cards(spark, path)


# ---------------------------------------------------------------- sites


def site(url: Column) -> Column:
    """The host part of a URL, lower-cased in ASCII; '' without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def site_difficulty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often readers look words up on each site, per word of text they submitted from it."""
    posted = read_table(spark, data_dir, "posted_events")
    checked = check_store(posted, ["sentence_id"]).groupBy(F.col("sentence_id").alias("id")).agg(F.count(F.lit(1)).alias("n_checks"))
    sentences = with_atoms(current_accepted(posted), tokenizer_for(spark, data_dir))
    rows = sentences.select("id", site(F.col("url")).alias("site"), F.size("atoms").alias("n_atoms")).join(checked, "id", "left")
    sites = rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_sentences"), F.sum("n_atoms").alias("n_atoms"), F.coalesce(F.sum("n_checks"), F.lit(0)).alias("n_checks")
    )
    return sites.withColumn("checks_per_atom", F.try_divide("n_checks", "n_atoms"))


# ---------------------------------------------------------------- words remembered


def words_remembered(checked: DataFrame, atoms: DataFrame) -> DataFrame:
    """How often learners met a looked-up word again, and how often they had to look it up once more.

    ``checked`` has (user_id, lemma, sentence_id, ts), ``atoms`` the words of each
    sentence.  A learner has read the sentences that they checked a word in.
    """
    lookups = checked.groupBy("user_id", "sentence_id", "lemma").agg(F.min("ts").alias("ts"))
    read = lookups.groupBy("user_id", "sentence_id").agg(F.min("ts").alias("read_at"))
    first = lookups.groupBy("user_id", "lemma").agg(F.min("ts").alias("first_checked"))
    words = atoms.select(F.col("id").alias("sentence_id"), F.when(F.col("lemma") != "", F.col("lemma")).otherwise(F.col("surface")).alias("lemma")).distinct()
    met = read.join(words, "sentence_id").join(first, ["user_id", "lemma"]).where("read_at > first_checked")
    met = met.join(lookups.select("user_id", "sentence_id", "lemma", F.lit(1).alias("again")), ["user_id", "sentence_id", "lemma"], "left")
    counts = met.groupBy("user_id", "lemma").agg(F.count(F.lit(1)).alias("n_met"), F.count("again").alias("n_looked_up"))
    return counts.withColumn("n_remembered", F.col("n_met") - F.col("n_looked_up"))


def words_remembered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and looked-up word: later meetings, those with another look-up, and those without."""
    ws, taps = new_workspace(spark, "words_remembered"), read_table(spark, data_dir, "token_taps")
    # A learner has read only sentences with clicks.  They are analyzed once, for the checks and for the words met.
    tapped_atoms(read_table(spark, data_dir, "posted_events"), taps, tokenizer_for(spark, data_dir)).write.parquet(f"{ws}/atoms")
    atoms = spark.read.parquet(f"{ws}/atoms")
    return words_remembered(tapped_checks(taps, atoms), atoms)


# ---------------------------------------------------------------- words due for review

REVIEW_DAY = date(2026, 5, 1)


def reviews_due(store: DataFrame, today: date) -> DataFrame:
    """Looked-up words that each learner should review by ``today``.

    A word that is looked up again has been forgotten in between, so it is due
    when the learner's usual number of days between look-ups has passed since
    the last one; after a single look-up it is due the next day.  Look-ups on
    one UTC day count once, and those after ``today`` are left out.
    """
    dated = store.where("user_id is not null and lemma != ''").select("user_id", "lemma", utc_day_of_millis(F.col("ts")).alias("day"))
    days = dated.where(F.col("day") <= F.lit(today)).distinct()
    words = days.groupBy("user_id", "lemma").agg(F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    usual = F.floor(F.try_divide(F.datediff("last_day", "first_day"), F.col("n_days") - 1))
    words = words.withColumn("interval_days", F.coalesce(usual, F.lit(1)).cast("int"))
    words = words.withColumn("due_day", F.date_add("last_day", F.col("interval_days"))).where(F.col("due_day") <= F.lit(today))
    return words.select("user_id", "lemma", "n_days", "last_day", "interval_days", "due_day", F.datediff(F.lit(today), "due_day").alias("days_overdue"))


def vocabulary_forecast_job(spark: SparkSession, data_dir: str, today: date = REVIEW_DAY) -> DataFrame:
    """The words that each learner should review today, from the gaps between their look-ups."""
    return reviews_due(check_store(read_table(spark, data_dir, "posted_events"), ["user_id", "lemma", "ts"]), today)


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

VOCABULARY_FORECAST_SQL = CHECK_STORE_SQL + """
, days AS (
  SELECT DISTINCT user_id, lemma, CAST(DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS DATE) AS day
  FROM store WHERE user_id IS NOT NULL AND lemma <> '' AND ts < 1777680000000),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id, lemma ORDER BY day) AS gap FROM days),
words AS (
  SELECT user_id, lemma, count(*) AS n_days, max(day) AS last_day, CAST(coalesce(sum(gap) // count(gap), 1) AS INTEGER) AS interval_days
  FROM gaps GROUP BY ALL)
SELECT *, last_day + interval_days AS due_day, CAST(DATE '2026-05-01' - (last_day + interval_days) AS INTEGER) AS days_overdue
FROM words WHERE last_day + interval_days <= DATE '2026-05-01'
"""

LEXICON_GAPS_SQL = MORPHEMES_SQL + """
, uncovered AS (
  SELECT w.id, w.p, substring(l.text, w.p, 1) AS c, w.p - row_number() OVER (PARTITION BY w.id ORDER BY w.p) AS run
  FROM walk w JOIN lens l USING (id)
  WHERE w.p <= length(l.text) AND substring(l.text, w.p, 1) <> ' ' AND NOT EXISTS (FROM best b WHERE b.id = w.id AND b.p = w.p)),
gaps AS (SELECT id, string_agg(c, '' ORDER BY p) AS gap FROM uncovered GROUP BY id, run)
SELECT gap, count(*) AS n_occurrences, count(DISTINCT id) AS n_sentences, min(id) AS example_id FROM gaps GROUP BY gap
"""

RECOMMENDATION_EXAMPLES_SQL = ATOMS_SQL + """
, lists AS (
  SELECT user_id, arg_max(ROW(recs), (written_at, write_seq)) AS latest FROM rec_history WHERE user_id IS NOT NULL GROUP BY user_id),
listed AS (SELECT DISTINCT user_id, r.lemma AS lemma FROM (SELECT user_id, unnest(latest[1]) AS r FROM lists) WHERE r.lemma IS NOT NULL),
examples AS (
  SELECT * FROM (
    SELECT a.lemma, a.id, s.text, a.surface, row_number() OVER (PARTITION BY a.lemma ORDER BY length(s.text), a.id, a.atom_idx) AS rn
    FROM atoms a JOIN sent s USING (id)) WHERE rn = 1)
SELECT l.user_id, l.lemma, e.id AS example_id, e.text AS example, e.surface FROM listed l LEFT JOIN examples e USING (lemma)
"""

FLASHCARD_EXPORT_SQL = LATEST_SENTENCE_SQL + CHECK_STORE_SQL.replace("WITH store", ", store") + r"""
, own AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, lemma) AS n_checks,
         row_number() OVER (PARTITION BY user_id, lemma ORDER BY ts DESC NULLS LAST, id DESC) AS newest
  FROM store WHERE user_id IS NOT NULL AND lemma <> '')
SELECT o.user_id, o.lemma, o.surface, o.reading, o.pos_en, o.conjugation, s.clean AS sentence, o.n_checks, make_timestamp(o.ts * 1000) AS last_checked
FROM own o LEFT JOIN latest s ON s.rn = 1 AND s.id = o.sentence_id AND regexp_matches(s.clean, '[\x{3000}-\x{9FFF}]')
WHERE o.newest = 1
"""

SITE_DIFFICULTY_SQL = ATOMS_SQL + CHECK_STORE_SQL.replace("WITH store", ", store") + """
, per_sentence AS (
  SELECT s.id, CASE WHEN s.url LIKE '%://%' THEN lower(regexp_extract(s.url, '://([^/?#]*)', 1)) ELSE '' END AS site,
         (SELECT count(*) FROM atoms a WHERE a.id = s.id) AS n_atoms, (SELECT count(*) FROM store c WHERE c.sentence_id = s.id) AS n_checks
  FROM sent s)
SELECT site, count(*) AS n_sentences, CAST(sum(n_atoms) AS BIGINT) AS n_atoms, CAST(sum(n_checks) AS BIGINT) AS n_checks,
       sum(n_checks) / sum(n_atoms) AS checks_per_atom
FROM per_sentence GROUP BY site
"""

WORDS_REMEMBERED_SQL = ATOMS_SQL + """
, words AS (SELECT id AS sentence_id, atom_idx, coalesce(nullif(lemma, ''), surface) AS lemma FROM atoms),
checked AS (
  SELECT DISTINCT coalesce(nullif(t.user_id, ''), 'anonymous') AS user_id, t.sentence_id, t.ts, w.lemma
  FROM token_taps t JOIN words w ON w.sentence_id = t.sentence_id AND w.atom_idx = t.token_index),
read AS (SELECT user_id, sentence_id, min(ts) AS read_at FROM checked GROUP BY ALL),
first AS (SELECT user_id, lemma, min(ts) AS first_checked FROM checked GROUP BY ALL),
met AS (
  SELECT DISTINCT r.user_id, r.sentence_id, w.lemma FROM read r JOIN words w USING (sentence_id) JOIN first f USING (user_id, lemma)
  WHERE r.read_at > f.first_checked),
again AS (SELECT m.*, EXISTS (FROM checked c WHERE c.user_id = m.user_id AND c.sentence_id = m.sentence_id AND c.lemma = m.lemma) AS looked_up FROM met m)
SELECT user_id, lemma, count(*) AS n_met, count(*) FILTER (looked_up) AS n_looked_up, count(*) FILTER (NOT looked_up) AS n_remembered
FROM again GROUP BY ALL
"""
