"""Display and translation dictionaries, applied as literal map lookups.

The dictionaries are small and fixed, so each becomes one folded map literal
inside the plan and never needs a join or a Python function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names of the part-of-speech tags the analyzer emits.
POS_ENGLISH = {
    "名詞": "noun",
    "動詞": "verb",
    "形容詞": "adjective",
    "形状詞": "adj-na",
    "副詞": "adverb",
    "助詞": "particle",
    "助動詞": "auxiliary",
    "接続詞": "conjunction",
    "連体詞": "adnominal",
    "感動詞": "interjection",
    "代名詞": "pronoun",
    "接頭辞": "prefix",
    "接尾辞": "suffix",
    "記号": "symbol",
    "補助記号": "symbol",
    "空白": "whitespace",
}

# Plain-English meaning of an inflectional ending, keyed by its surface form.
ENDING_MEANING = {
    "た": "past",
    "だ": "past",
    "ない": "negative",
    "なかっ": "negative",
    "ぬ": "negative",
    "ん": "negative",
    "られ": "potential/passive",
    "れ": "potential/passive",
    "せ": "causative",
    "させ": "causative",
    "たい": "desiderative",
    "ます": "polite",
    "ませ": "polite",
    "ば": "conditional",
    "う": "volitional",
    "よう": "volitional",
    "て": "te-form",
    "で": "te-form",
    "てる": "progressive",
}

# Glosses of conjugation forms shown next to a clicked word.
CFORM_GLOSS = {
    "連用形-一般": "continuative (-masu stem)",
    "連用形-促音便": "continuative (て/た)",
    "未然形-一般": "irrealis (negative stem)",
    "終止形-一般": "terminal (dictionary)",
    "連体形-一般": "attributive",
    "仮定形-一般": "hypothetical (-ば)",
    "命令形": "imperative",
    "意志推量形": "volitional",
}

# Parts of speech that head an inflected word, and those that act as endings.
HEAD_POS = ("動詞", "形容詞", "形状詞")
ENDING_POS = ("助動詞", "接尾辞")
ENDING_PARTICLE = "助詞"
ENDING_PARTICLE_SURFACES = ("て", "で")

BASE_FORM_LABEL = "base form (no conjugation)"
DICTIONARY_URL = "https://jisho.org/search/"


def map_literal(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def pos_english(pos: Column) -> Column:
    """English name of a part-of-speech tag; unknown tags pass through."""
    return F.coalesce(F.try_element_at(map_literal(POS_ENGLISH), pos), pos)


def ending_meaning(surface: Column) -> Column:
    """Meaning of an ending by its surface form; NULL when unknown."""
    return F.try_element_at(map_literal(ENDING_MEANING), surface)


def cform_label(cform: Column) -> Column:
    """``form (gloss)`` for known conjugation forms, else the form itself."""
    gloss = F.try_element_at(map_literal(CFORM_GLOSS), cform)
    return F.when(gloss.isNotNull(), F.concat(cform, F.lit(" ("), gloss, F.lit(")"))).otherwise(cform)


def pos_label(pos: Column, pos_en: Column) -> Column:
    """``pos (pos_en)`` when the English name is non-empty, else the tag."""
    return F.when(
        pos_en.isNotNull() & (pos_en != ""), F.concat(pos, F.lit(" ("), pos_en, F.lit(")"))
    ).otherwise(pos)


def conjugation_label(c: Column) -> Column:
    """Show an empty conjugation summary as the base form."""
    return F.when(c == "", F.lit(BASE_FORM_LABEL)).otherwise(c)


def dictionary_url(lemma: Column) -> Column:
    """Dictionary search link with the lemma percent-encoded as UTF-8.

    ``url_encode`` follows form encoding, so a space becomes ``+`` and the
    unreserved marks ``! ' ( ) ~`` are escaped; both are undone here so the
    result keeps A-Z a-z 0-9 - _ . ! ~ * ' ( ) as they are.
    """
    enc = F.url_encode(lemma)
    for escaped, plain in (("+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~"), ("%2A", "*")):
        enc = F.replace(enc, F.lit(escaped), F.lit(plain))
    return F.concat(F.lit(DICTIONARY_URL), enc)


def score_label(score: Column) -> Column:
    """Whole numbers bare, anything else rounded to two decimals."""
    d = score.cast("double")
    return F.when(d == F.floor(d), F.format_string("%.0f", d)).otherwise(F.format_string("%.2f", d))
