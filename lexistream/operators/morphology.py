"""Sentence analysis: longest-match segmentation, phrase merging and labels.

Everything here is a ``Column -> Column`` expression over arrays, evaluated
row by row inside the JVM: no shuffle, no Python worker, and the same code
runs in a batch job or a streaming query.

Segmentation (``LexiconTokenizer``) scans a text left to right, skips
U+0020, and at each position takes the longest lexicon surface starting
there, else the single code point.  The lexicon is compiled once on the
driver into

* a trie-shaped regular expression whose alternatives at each node are split
  into a balanced tree of character-range look-aheads, so a position costs
  O(log branching) instead of one test per surface; and
* a hashed dictionary literal: ``array<map<surface, features>>`` indexed by
  ``pmod(hash(surface), buckets)``, which turns every feature lookup into one
  hash and a short map probe instead of a linear scan of the whole lexicon.

Both are literals that travel with each stage's task binary, which Spark
broadcasts once per executor.  A dictionary grows with the language, not with
the texts: some hundred bytes an entry, whatever the number of sentences.

This backend cannot tell homographs apart and is not equivalent to a
statistical analyzer such as MeCab; it reproduces dictionary longest-match
segmentation exactly.

Merging (``merge_inflections``): a morpheme is absorbed into the atom before
it if and only if it is an ending and the nearest earlier non-ending is a
verb or adjective head.  Each morpheme is coded as one class letter plus its
zero-padded index, and one regular expression, ``H(E)*|any single``, cuts the
coded string into atoms in linear time; each match carries the start index
and length of its atom, which ``slice`` turns back into morphemes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistream.functions.arrays import let
from lexistream.functions.labels import (
    ENDING_PARTICLE,
    ENDING_PARTICLE_SURFACES,
    ENDING_POS,
    HEAD_POS,
    ending_meaning,
    pos_english,
)

FEATURES = ("lemma", "kana", "pos1", "ctype", "cform")
MORPHEME_DDL = "struct<surface:string,lemma:string,kana:string,pos1:string,ctype:string,cform:string>"
INDEX_WIDTH = 10  # digits of a morpheme index in the coded class string
TRIE_FANOUT = 8  # alternatives tested in a row before splitting by character range
HASH_SPAN = 1 << 30  # hashes are brought to the driver modulo this power of two


def clean_feature(c: Column, default: Column) -> Column:
    """NULL, '' and '*' mean missing; missing takes the default."""
    return F.coalesce(F.nullif(F.nullif(c, F.lit("")), F.lit("*")), default)


def lexicon_features(lexicon: DataFrame) -> DataFrame:
    """Lexicon features as the analyzer uses them, with English part of speech."""
    return lexicon.select(
        "surface",
        clean_feature(F.col("lemma"), F.col("surface")).alias("lemma"),
        clean_feature(F.col("kana"), F.lit("")).alias("reading"),
        clean_feature(F.col("pos1"), F.lit("")).alias("pos"),
        pos_english(clean_feature(F.col("pos1"), F.lit(""))).alias("pos_en"),
        clean_feature(F.col("ctype"), F.lit("")).alias("ctype"),
        clean_feature(F.col("cform"), F.lit("")).alias("cform"),
    )


def is_ending(pos1: Column, surface: Column) -> Column:
    return pos1.isin(*ENDING_POS) | ((pos1 == ENDING_PARTICLE) & surface.isin(*ENDING_PARTICLE_SURFACES))


def is_head(pos1: Column) -> Column:
    return pos1.isin(*HEAD_POS)


def ending_meanings(lexicon: DataFrame) -> DataFrame:
    """Lexicon entries that act as endings, with the meaning of their surface."""
    ends = lexicon.where(is_ending(F.col("pos1"), F.col("surface")))
    return ends.select("surface", "pos1", ending_meaning(F.col("surface")).alias("meaning"))


def _escape(ch: str) -> str:
    return ch if ch.isalnum() else "\\x{%X}" % ord(ch)


def trie_pattern(surfaces, fanout: int = TRIE_FANOUT) -> str:
    """Java regex matching the longest surface at a position, else one non-space code point."""
    trie: dict = {}
    for word in surfaces:
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def branches(node: dict, keys: list[str]) -> str:
        if len(keys) <= fanout:
            return "|".join(_escape(k) + subtree(node[k]) for k in keys)
        mid = len(keys) // 2
        lo, hi = keys[:mid], keys[mid:]
        return "(?=[\\x{%X}-\\x{%X}])(?:%s)|(?:%s)" % (ord(lo[0]), ord(lo[-1]), branches(node, lo), branches(node, hi))

    def subtree(node: dict) -> str:
        keys = sorted(k for k in node if k)
        if not keys:
            return ""
        # Longer continuations first; the empty alternative ends a word here.
        return "(?:" + branches(node, keys) + ("|)" if "" in node else ")")

    top = sorted(k for k in trie if k and k != " ")
    if not top:
        return "[^ ]"
    return "(?:" + branches(trie, top) + ")|[^ ]"


class LexiconTokenizer:
    """Dictionary longest-match segmenter compiled from a lexicon DataFrame."""

    def __init__(self, lexicon: DataFrame, buckets: int | None = None):
        usable = lexicon.where(
            F.col("surface").isNotNull() & (F.col("surface") != "") & ~F.col("surface").startswith(" ")
        )
        cleaned = usable.groupBy("surface").agg(
            F.min(
                F.struct(
                    clean_feature(F.col("lemma"), F.col("surface")).alias("lemma"),
                    clean_feature(F.col("kana"), F.lit("")).alias("kana"),
                    clean_feature(F.col("pos1"), F.lit("")).alias("pos1"),
                    clean_feature(F.col("ctype"), F.lit("")).alias("ctype"),
                    clean_feature(F.col("cform"), F.lit("")).alias("cform"),
                )
            ).alias("f")
        )
        # Each row brings its hash modulo 2**30; any power-of-two bucket count divides it.
        rows = cleaned.select("surface", "f.*", F.pmod(F.hash("surface"), F.lit(HASH_SPAN)).alias("h")).collect()
        size = 1
        while size < max(buckets or len(rows), 1):
            size *= 2
        self.buckets = size
        table: list[dict] = [dict() for _ in range(self.buckets)]
        for r in rows:
            table[r["h"] % self.buckets][r["surface"]] = {"surface": r["surface"], **{f: r[f] for f in FEATURES}}
        self.size = len(rows)
        self.pattern = trie_pattern(r["surface"] for r in rows)
        self._table_json = json.dumps(table, ensure_ascii=False)

    def gaps(self, text: Column) -> Column:
        """Runs of neighbouring characters that no entry covers when the text is segmented, in order."""
        words = self.pattern.removesuffix("[^ ]")  # with the bar before the single characters
        run = f"{words}((?:(?!{words.removesuffix('|') or '(?!)'})[^ ])+)"
        return F.filter(F.regexp_extract_all(text, F.lit(run), 1), lambda gap: gap != "")

    def _table(self) -> Column:
        # from_json of a literal folds to one map-array literal when the plan is optimised.
        ddl = f"array<map<string,{MORPHEME_DDL}>>"
        return F.from_json(F.lit(self._table_json), ddl)

    def lookup(self, surface: Column) -> Column:
        bucket = F.pmod(F.hash(surface), F.lit(self.buckets)) + F.lit(1)
        return F.try_element_at(F.try_element_at(self._table(), bucket), surface)

    def morphemes(self, text: Column) -> Column:
        """Ordered morphemes of a text; NULL text gives an empty array."""
        surfaces = F.coalesce(F.regexp_extract_all(text, F.lit(self.pattern), 0), F.array().cast("array<string>"))
        blank = F.lit("")
        # Entries are stored as finished morphemes; a surface with no entry is its own lemma.
        return F.transform(
            surfaces,
            lambda s: F.coalesce(
                self.lookup(s),
                F.struct(
                    s.alias("surface"), s.alias("lemma"), blank.alias("kana"),
                    blank.alias("pos1"), blank.alias("ctype"), blank.alias("cform"),
                ),
            ),
        )


def _class_code(m: Column, i: Column) -> Column:
    cls = F.when(is_ending(m["pos1"], m["surface"]), "E").when(is_head(m["pos1"]), "H").otherwise("O")
    return F.concat(cls, F.lpad(i.cast("string"), INDEX_WIDTH, "0"))


def merge_inflections(morphs: Column) -> Column:
    """Merge morphemes into atoms: a head absorbs the unbroken run of endings after it.

    Returns ``array<struct<surface, lemma, reading, pos, pos_en, ctype, cform,
    conjugation, n_morphemes>>``.
    """
    return let(morphs, _merge)


def _merge(morphs: Column) -> Column:
    w = INDEX_WIDTH
    coded = F.array_join(F.transform(morphs, _class_code), "")
    atom_regex = f"H[0-9]{{{w}}}(?:E[0-9]{{{w}}})*|[HEO][0-9]{{{w}}}"
    groups = F.regexp_extract_all(coded, F.lit(atom_regex), 0)
    spans = F.transform(
        groups,
        lambda g: F.slice(
            morphs,
            F.substring(g, 2, w).cast("int") + F.lit(1),
            (F.length(g) / F.lit(w + 1)).cast("int"),
        ),
    )
    return F.transform(spans, _atom)


def conjugation_summary(endings: Column) -> Column:
    """Distinct meanings of the endings, first-seen order, joined by ' · '."""
    meanings = F.transform(endings, lambda m: ending_meaning(m["surface"]))
    return F.array_join(F.array_distinct(F.array_compact(meanings)), " · ")


def _atom(ms: Column) -> Column:
    head = ms[0]
    cforms = F.filter(F.transform(ms, lambda m: m["cform"]), lambda c: c != "")
    return F.struct(
        F.array_join(F.transform(ms, lambda m: m["surface"]), "").alias("surface"),
        head["lemma"].alias("lemma"),
        F.array_join(F.transform(ms, lambda m: m["kana"]), "").alias("reading"),
        head["pos1"].alias("pos"),
        pos_english(head["pos1"]).alias("pos_en"),
        head["ctype"].alias("ctype"),
        F.coalesce(F.try_element_at(cforms, F.lit(-1)), F.lit("")).alias("cform"),
        conjugation_summary(F.slice(ms, 2, F.size(ms))).alias("conjugation"),
        F.size(ms).alias("n_morphemes"),
    )


TOKEN_FIELDS = ("surface", "lemma", "reading", "pos", "pos_en", "ctype", "cform", "conjugation")


def atoms_to_tokens(atoms: Column) -> Column:
    """The published token list: atoms without their morpheme counts."""
    return F.transform(atoms, lambda a: F.struct(*[a[f].alias(f) for f in TOKEN_FIELDS]))


def analyze_text(text: Column, tokenizer: LexiconTokenizer) -> Column:
    """Text to published tokens; NULL or empty text gives ``[]``."""
    return atoms_to_tokens(merge_inflections(tokenizer.morphemes(text)))
