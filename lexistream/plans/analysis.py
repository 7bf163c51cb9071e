"""Sentence analysis jobs: segmentation, phrase merge, labels and the result store.

The analyzed sentences are the current accepted sentence of each id (latest
``received_at``, then larger ``post_seq``).  Analysis is a per-row array
expression, so every job here is one scan of the posted events, one keyed
aggregate to pick the current sentence, and a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.functions.arrays import let
from lexistream.functions.text import js_trim
from lexistream.operators.checks import check_store
from lexistream.operators.gate import latest_gated_sentences
from lexistream.operators.morphology import (
    LexiconTokenizer,
    analyze_text,
    atoms_to_tokens,
    ending_meanings,
    lexicon_features,
    merge_inflections,
)
from lexistream.operators.stores import read_results, upsert_results
from lexistream.sources.tables import read_table
from lexistream.sources.workspace import new_workspace


def _posted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posted_events")


def tokenizer_for(spark: SparkSession, data_dir: str) -> LexiconTokenizer:
    """The segmenter for the lexicon that ``data_dir`` holds now."""
    return LexiconTokenizer(read_table(spark, data_dir, "lexicon"))


# ---------------------------------------------------------------- operators


def current_accepted(posted: DataFrame) -> DataFrame:
    """The current gated sentence per id, kept only when accepted."""
    latest = latest_gated_sentences(posted)
    return latest.where(F.col("status") == "accepted").select("id", "text", "url", "title", "ts")


def with_atoms(sentences: DataFrame, tokenizer: LexiconTokenizer, text_col: str = "text") -> DataFrame:
    """Add ``morphemes`` and merged ``atoms`` array columns, each computed once per row."""
    both = let(
        tokenizer.morphemes(F.col(text_col)),
        lambda ms: F.struct(ms.alias("morphemes"), merge_inflections(ms).alias("atoms")),
    )
    return sentences.withColumn("_analysis", both).select(*sentences.columns, "_analysis.morphemes", "_analysis.atoms")


def explode_morphemes(analyzed: DataFrame) -> DataFrame:
    return analyzed.select("id", F.posexplode("morphemes").alias("idx", "m")).select(
        "id", "idx", "m.surface", "m.lemma", "m.kana", "m.pos1", "m.ctype", "m.cform"
    )


def explode_all_atoms(analyzed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return analyzed.select("id", *keep, F.posexplode("atoms").alias("atom_idx", "a")).select(
        "id", *keep, "atom_idx", "a.*"
    )


def visible_atoms(atoms: DataFrame) -> DataFrame:
    """Atoms with a non-blank surface, keeping their original positions."""
    return atoms.where(js_trim(F.col("surface")) != "").select(
        "id",
        "atom_idx",
        "surface",
        "lemma",
        "reading",
        F.when(F.col("pos") == "", "other").otherwise(F.col("pos")).alias("pos_label"),
    )


def result_rows(gated: DataFrame, tokenizer, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result rows of gated sentences: analyzed tokens, or the rejection.

    Both kinds come from one pass, so the gated sentences are worked out once.
    """
    accepted = F.col("status") == "accepted"
    rows = gated.where(F.col("status").isin("accepted", "rejected")).withColumn("tokens", F.when(accepted, analyze_text(F.col("text"), tokenizer)))
    return rows.select(
        "id", "text", "url", F.when(~accepted, F.col("title")).alias("title"), "ts",
        F.when(accepted, "analyzed").otherwise("rejected").alias("status"), F.when(~accepted, F.col("reason")).alias("reason"),
        F.when(accepted, F.size("tokens")).cast("int").alias("token_count"), "tokens", *keep,
    )


def analyzed_results(accepted: DataFrame, tokenizer, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result rows of accepted sentences: status 'analyzed' with their token lists."""
    missing = F.lit(None).cast("string")
    gated = accepted.withColumns({"status": F.lit("accepted"), "title": missing, "reason": missing})
    return result_rows(gated, tokenizer, keep).drop("title", "reason")


def result_outcome(results: DataFrame) -> DataFrame:
    """Outcome of each stored result: no Japanese, other rejection, no tokens, or ok."""
    outcome = (
        F.when(F.col("status") == "rejected", F.when(F.col("reason") == "no_japanese", "no_japanese").otherwise("rejected"))
        .when(F.col("tokens").isNull() | (F.size("tokens") == 0), "no_tokens")
        .otherwise("ok")
    )
    return results.select("id", outcome.alias("outcome"))


# ---------------------------------------------------------------- jobs


def tokenize_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered morphemes of every current accepted sentence, by dictionary longest match."""
    tok = tokenizer_for(spark, data_dir)
    current = current_accepted(_posted(spark, data_dir))
    return explode_morphemes(current.select("id", tok.morphemes(F.col("text")).alias("morphemes")))


def merge_inflections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atoms of every current accepted sentence after the phrase merge."""
    tok = tokenizer_for(spark, data_dir)
    atoms = explode_all_atoms(with_atoms(current_accepted(_posted(spark, data_dir)), tok))
    return atoms.select("id", "atom_idx", "surface", "lemma", "reading", "pos", "ctype", "cform", "n_morphemes")


def conjugation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conjugation label of every atom."""
    tok = tokenizer_for(spark, data_dir)
    atoms = explode_all_atoms(with_atoms(current_accepted(_posted(spark, data_dir)), tok))
    return atoms.select("id", "atom_idx", "conjugation")


def analyze_text_atoms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token list (atoms with reading, English part of speech, conjugation) per sentence."""
    tok = tokenizer_for(spark, data_dir)
    analyzed = with_atoms(current_accepted(_posted(spark, data_dir)), tok)
    return analyzed.select(
        "id", F.size("atoms").cast("int").alias("token_count"), atoms_to_tokens(F.col("atoms")).alias("tokens")
    )


def explode_atoms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visible atom, original positions kept."""
    tok = tokenizer_for(spark, data_dir)
    return visible_atoms(explode_all_atoms(with_atoms(current_accepted(_posted(spark, data_dir)), tok)))


def lexicon_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lexicon features with English part of speech."""
    return lexicon_features(read_table(spark, data_dir, "lexicon"))


def ending_meanings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon endings with the meaning of their surface form."""
    return ending_meanings(read_table(spark, data_dir, "lexicon"))


def corpus_lemma_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atom frequency per lemma across analyzed sentences, beside its check count."""
    posted = _posted(spark, data_dir)
    tok = tokenizer_for(spark, data_dir)
    atoms = explode_all_atoms(with_atoms(current_accepted(posted), tok))
    corpus = atoms.groupBy("lemma").agg(
        F.count(F.lit(1)).alias("n_atoms"), F.count_distinct("id").alias("n_sentences")
    )
    checked = (
        check_store(posted, ["lemma"]).where(F.col("lemma").isNotNull()).groupBy("lemma").agg(F.count(F.lit(1)).alias("n_checks"))
    )
    return corpus.join(checked, "lemma", "left").select(
        "lemma", "n_atoms", "n_sentences", F.coalesce(F.col("n_checks"), F.lit(0)).alias("n_checks")
    )


def result_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current result of every sentence id to the keyed result store and read it back.

    The current gated version per id is picked on narrow columns first, so
    only it is analyzed; it is appended with its version, and the store's
    read takes the latest version per id, so a later submission with the
    same id replaces an earlier one.
    """
    tok = tokenizer_for(spark, data_dir)
    current = latest_gated_sentences(_posted(spark, data_dir))
    results = result_rows(current, tok, keep=("received_at", "post_seq"))
    store = f"{new_workspace(spark, 'result_store')}/results"
    upsert_results(results, store)
    return read_results(spark, store)


def result_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome class of each sentence's current result."""
    tok = tokenizer_for(spark, data_dir)
    return result_outcome(result_rows(latest_gated_sentences(_posted(spark, data_dir)), tok))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

# Current accepted sentence per id, its longest lexicon match at each position
# (1-based), and a recursive walk that takes the greedy path through them.
MORPHEMES_SQL = r"""
WITH RECURSIVE gated AS (
  SELECT *, trim(regexp_replace(text, '[\x00-\x20\x7F]+', ' ', 'g'), ' ') AS clean FROM posted_events
  WHERE NOT coalesce(event_type = 'word_check', false) AND id IS NOT NULL AND text IS NOT NULL AND text <> ''
    AND trim(regexp_replace(text, '[\x00-\x20\x7F]+', ' ', 'g'), ' ') <> ''),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn FROM gated)
  WHERE rn = 1),
sent AS (SELECT id, clean AS text, url FROM latest WHERE regexp_matches(clean, '[\x{3000}-\x{9FFF}]')),
lex AS (SELECT * FROM lexicon WHERE surface <> '' AND NOT starts_with(surface, ' ')),
cand AS (
  SELECT s.id, p, l AS len, substring(s.text, p, l) AS sub
  FROM sent s, range(1, length(s.text) + 1) r(p), range(1, (SELECT max(length(surface)) FROM lex) + 1) q(l)
  WHERE p + l - 1 <= length(s.text)),
best AS (SELECT c.id, c.p, max(c.len) AS len FROM cand c JOIN lex ON lex.surface = c.sub GROUP BY ALL),
lens AS (
  SELECT s.id, s.text, list(coalesce(b.len, 1) ORDER BY r.p) AS lens
  FROM sent s, range(1, length(s.text) + 1) r(p) LEFT JOIN best b ON b.id = s.id AND b.p = r.p GROUP BY ALL),
walk(id, p, idx) AS (
  SELECT id, 1, 0 FROM lens WHERE length(text) > 0
  UNION ALL
  SELECT w.id,
         w.p + CASE WHEN substring(l.text, w.p, 1) = ' ' THEN 1 ELSE l.lens[w.p] END,
         w.idx + CASE WHEN substring(l.text, w.p, 1) = ' ' THEN 0 ELSE 1 END
  FROM walk w JOIN lens l USING (id) WHERE w.p <= length(l.text)),
morph AS (
  SELECT w.id, CAST(w.idx AS INTEGER) AS idx, substring(l.text, w.p, l.lens[w.p]) AS surface
  FROM walk w JOIN lens l USING (id) WHERE w.p <= length(l.text) AND substring(l.text, w.p, 1) <> ' '),
morphemes AS (
  SELECT m.id, m.idx, m.surface,
         coalesce(nullif(nullif(x.lemma, ''), '*'), m.surface) AS lemma,
         coalesce(nullif(nullif(x.kana, ''), '*'), '') AS kana,
         coalesce(nullif(nullif(x.pos1, ''), '*'), '') AS pos1,
         coalesce(nullif(nullif(x.ctype, ''), '*'), '') AS ctype,
         coalesce(nullif(nullif(x.cform, ''), '*'), '') AS cform
  FROM morph m LEFT JOIN lex x ON x.surface = m.surface)
"""

TOKENIZE_SENTENCES_SQL = MORPHEMES_SQL + """
SELECT id, idx, surface, lemma, kana, pos1, ctype, cform FROM morphemes
"""

# Window form of the phrase merge: absorbed iff an ending whose nearest earlier
# non-ending is a head; atom numbers are running counts of non-absorbed morphemes.
ATOMS_SQL = MORPHEMES_SQL + """
, classed AS (
  SELECT *, (pos1 IN ('助動詞', '接尾辞') OR (pos1 = '助詞' AND surface IN ('て', 'で'))) AS ending
  FROM morphemes),
marked AS (
  SELECT *, ending AND coalesce(last_value(CASE WHEN NOT ending THEN pos1 END IGNORE NULLS) OVER (
           PARTITION BY id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           IN ('動詞', '形容詞', '形状詞'), false) AS absorbed
  FROM classed),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN absorbed THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY idx) - 1 AS INTEGER) AS atom_idx,
         CASE WHEN absorbed THEN CASE surface
           WHEN 'た' THEN 'past' WHEN 'だ' THEN 'past' WHEN 'ない' THEN 'negative' WHEN 'なかっ' THEN 'negative'
           WHEN 'ぬ' THEN 'negative' WHEN 'ん' THEN 'negative' WHEN 'られ' THEN 'potential/passive'
           WHEN 'れ' THEN 'potential/passive' WHEN 'せ' THEN 'causative' WHEN 'させ' THEN 'causative'
           WHEN 'たい' THEN 'desiderative' WHEN 'ます' THEN 'polite' WHEN 'ませ' THEN 'polite'
           WHEN 'ば' THEN 'conditional' WHEN 'う' THEN 'volitional' WHEN 'よう' THEN 'volitional'
           WHEN 'て' THEN 'te-form' WHEN 'で' THEN 'te-form' WHEN 'てる' THEN 'progressive' END END AS meaning
  FROM marked),
firsts AS (
  SELECT *, meaning IS NOT NULL AND row_number() OVER (PARTITION BY id, atom_idx, meaning ORDER BY idx) = 1 AS first_meaning
  FROM numbered),
atoms AS (
  SELECT id, atom_idx,
         string_agg(surface, '' ORDER BY idx) AS surface,
         arg_min(lemma, idx) AS lemma,
         string_agg(kana, '' ORDER BY idx) AS reading,
         arg_min(pos1, idx) AS pos,
         arg_min(ctype, idx) AS ctype,
         coalesce(arg_max(cform, idx) FILTER (WHERE cform <> ''), '') AS cform,
         coalesce(string_agg(meaning, ' · ' ORDER BY idx) FILTER (WHERE first_meaning), '') AS conjugation,
         CAST(count(*) AS INTEGER) AS n_morphemes
  FROM firsts GROUP BY id, atom_idx)
"""

MERGE_INFLECTIONS_SQL = ATOMS_SQL + """
SELECT id, atom_idx, surface, lemma, reading, pos, ctype, cform, n_morphemes FROM atoms
"""

CONJUGATION_SUMMARY_SQL = ATOMS_SQL + """
SELECT id, atom_idx, conjugation FROM atoms
"""

POS_EN_SQL = """CASE {x}
  WHEN '名詞' THEN 'noun' WHEN '動詞' THEN 'verb' WHEN '形容詞' THEN 'adjective' WHEN '形状詞' THEN 'adj-na'
  WHEN '副詞' THEN 'adverb' WHEN '助詞' THEN 'particle' WHEN '助動詞' THEN 'auxiliary' WHEN '接続詞' THEN 'conjunction'
  WHEN '連体詞' THEN 'adnominal' WHEN '感動詞' THEN 'interjection' WHEN '代名詞' THEN 'pronoun' WHEN '接頭辞' THEN 'prefix'
  WHEN '接尾辞' THEN 'suffix' WHEN '記号' THEN 'symbol' WHEN '補助記号' THEN 'symbol' WHEN '空白' THEN 'whitespace'
  ELSE {x} END"""

TOKENS_SQL = ATOMS_SQL + f"""
, token_lists AS (
  SELECT id, CAST(count(*) AS INTEGER) AS token_count,
         list({{'surface': surface, 'lemma': lemma, 'reading': reading, 'pos': pos, 'pos_en': {POS_EN_SQL.format(x='pos')},
                'ctype': ctype, 'cform': cform, 'conjugation': conjugation}} ORDER BY atom_idx) AS tokens
  FROM atoms GROUP BY id)
"""

ANALYZE_TEXT_ATOMS_SQL = TOKENS_SQL + """
SELECT s.id, coalesce(t.token_count, 0) AS token_count, coalesce(t.tokens, []) AS tokens
FROM sent s LEFT JOIN token_lists t USING (id)
"""

# Browser-style trim: ASCII whitespace, Unicode spaces and the byte-order mark.
JS_TRIM_SQL = r"regexp_replace({x}, '^[\t-\r \x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{FEFF}}]+|[\t-\r \x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{FEFF}}]+$', '', 'g')"

EXPLODE_ATOMS_SQL = ATOMS_SQL + f"""
SELECT id, atom_idx, surface, lemma, reading, CASE WHEN pos = '' THEN 'other' ELSE pos END AS pos_label
FROM atoms WHERE {JS_TRIM_SQL.format(x='surface')} <> ''
"""

LEXICON_FEATURES_SQL = f"""
WITH f AS (
  SELECT surface, coalesce(nullif(nullif(lemma, ''), '*'), surface) AS lemma,
         coalesce(nullif(nullif(kana, ''), '*'), '') AS reading, coalesce(nullif(nullif(pos1, ''), '*'), '') AS pos,
         coalesce(nullif(nullif(ctype, ''), '*'), '') AS ctype, coalesce(nullif(nullif(cform, ''), '*'), '') AS cform
  FROM lexicon)
SELECT surface, lemma, reading, pos, {POS_EN_SQL.format(x='pos')} AS pos_en, ctype, cform FROM f
"""

ENDING_MEANINGS_SQL = """
SELECT surface, pos1, CASE surface
  WHEN 'た' THEN 'past' WHEN 'だ' THEN 'past' WHEN 'ない' THEN 'negative' WHEN 'なかっ' THEN 'negative'
  WHEN 'ぬ' THEN 'negative' WHEN 'ん' THEN 'negative' WHEN 'られ' THEN 'potential/passive'
  WHEN 'れ' THEN 'potential/passive' WHEN 'せ' THEN 'causative' WHEN 'させ' THEN 'causative'
  WHEN 'たい' THEN 'desiderative' WHEN 'ます' THEN 'polite' WHEN 'ませ' THEN 'polite'
  WHEN 'ば' THEN 'conditional' WHEN 'う' THEN 'volitional' WHEN 'よう' THEN 'volitional'
  WHEN 'て' THEN 'te-form' WHEN 'で' THEN 'te-form' WHEN 'てる' THEN 'progressive' END AS meaning
FROM lexicon WHERE pos1 IN ('助動詞', '接尾辞') OR (pos1 = '助詞' AND surface IN ('て', 'で'))
"""

CORPUS_LEMMA_FREQUENCY_SQL = ATOMS_SQL + """
, store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, post_seq DESC) AS rn
                 FROM posted_events WHERE event_type = 'word_check' AND id IS NOT NULL) WHERE rn = 1),
checked AS (SELECT lemma, count(*) AS n FROM store WHERE lemma IS NOT NULL GROUP BY lemma)
SELECT a.lemma, count(*) AS n_atoms, count(DISTINCT a.id) AS n_sentences, coalesce(any_value(c.n), 0) AS n_checks
FROM atoms a LEFT JOIN checked c USING (lemma) GROUP BY a.lemma
"""

RESULT_STORE_SQL = TOKENS_SQL + """
SELECT l.id, l.clean AS text, l.url,
       CASE WHEN s.id IS NULL THEN l.title END AS title, l.ts,
       CASE WHEN s.id IS NULL THEN 'rejected' ELSE 'analyzed' END AS status,
       CASE WHEN s.id IS NULL THEN 'no_japanese' END AS reason,
       CASE WHEN s.id IS NOT NULL THEN coalesce(t.token_count, 0) END AS token_count,
       CASE WHEN s.id IS NOT NULL THEN coalesce(t.tokens, []) END AS tokens
FROM latest l LEFT JOIN sent s USING (id) LEFT JOIN token_lists t USING (id)
"""

RESULT_OUTCOMES_SQL = TOKENS_SQL + """
SELECT l.id, CASE WHEN s.id IS NULL THEN 'no_japanese' WHEN coalesce(t.token_count, 0) = 0 THEN 'no_tokens' ELSE 'ok' END AS outcome
FROM latest l LEFT JOIN sent s USING (id) LEFT JOIN token_lists t USING (id)
"""
