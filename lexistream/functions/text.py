"""Text functions of the ingest gate and the reader, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII control characters, space or DEL; the gate turns each run into one space.
ASCII_CONTROL_RUN = r"[\x00-\x20\x7F]+"

# Code points the gate treats as Japanese script: U+3000 through U+9FFF.
JAPANESE_RANGE = r"[\x{3000}-\x{9FFF}]"

# Characters a browser's String.prototype.trim removes at both ends
# (ASCII whitespace, Unicode space separators, line/paragraph separators, BOM).
JS_TRIM_CLASS = r"[\x{9}-\x{D}\x{20}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def normalize_text(c: Column) -> Column:
    """Collapse runs of ASCII control characters and spaces to one space, trim spaces.

    Non-ASCII spaces (U+3000, U+00A0, U+0085, U+FEFF) are kept.  Idempotent.
    """
    return F.btrim(F.regexp_replace(c, ASCII_CONTROL_RUN, " "), F.lit(" "))


def has_japanese(c: Column) -> Column:
    """True when the text holds any code point in U+3000..U+9FFF."""
    return c.rlike(JAPANESE_RANGE)


def js_trim(c: Column) -> Column:
    r"""Trim the way the reader's JavaScript does (Unicode spaces and BOM included).

    The end is ``\z``: ``$`` would also match before a final line separator such as U+0085, which stays.
    """
    return F.regexp_replace(c, f"^{JS_TRIM_CLASS}+|{JS_TRIM_CLASS}+\\z", "")


def source_label(title: Column, url: Column) -> Column:
    """Title when present and non-empty, else the URL (even ''), else ''."""
    return F.coalesce(F.nullif(title, F.lit("")), url, F.lit(""))
