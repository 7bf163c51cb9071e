"""Remove passages that already stand elsewhere, by overlapping windows of lines.

A passage may fill only one or two long lines, so lines over ``LONG`` characters
are first cut at their sentence ends; each piece then counts as a line of its
own, and what stays is put together unchanged.

Every run of ``WINDOW`` consecutive lines is hashed.  A window that occurs more
than once in the whole corpus is repeated; its first occurrence (by document
key, then by line) stays, and the lines of all later ones go.  Overlapping
windows merge, so a repeated passage of any length from ``WINDOW`` lines on
disappears as a whole.  Single repeated lines stay, unless they are long and have
``WINDOW`` sentences.

Defined cases: a null text stays null.  A text with fewer lines than a window
stays as it is.  Windows of blank lines don't count.  A later window that
overlaps its own first occurrence takes only the lines beyond it.  Rows with
the same key and text are one document that arrived twice: they get the same
result.  A text that loses all its lines becomes empty.

Everything runs on built-in functions.  A window that a large share of all
documents has is reduced before the shuffle when counted, and its join
partition can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexistream.llm.tables import load

WINDOW = 3
#: Characters of a line that is not yet cut into sentences.
LONG = 100

#: Behind a sentence's end and its white space.  What ends within 20 characters (8 without spaces) is
#: no sentence of its own, so initials and list numbers stay with the words behind them.  The end itself
#: is looked for first: looking back 20 characters from every character would take most of the job's time.
_SENTENCE = r"(?<=[.!?][ \t])(?<=[^.!?]{20}[.!?][ \t])(?![ \t]|\z)|(?<=[。！？])(?<=[^。！？]{8}[。！？])(?![。！？]|\z)"


def pieces(line: Column) -> Column:
    """The sentences of a long line, with the white space behind them, or else the line itself."""
    return F.when(F.length(line) > LONG, F.split(line, _SENTENCE)).otherwise(F.array(line))


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of the documents that lose lines.

    ``docs`` has (key, digest, lines).  Returns (key, digest, gaps, rest): the
    stretches between removed lines as (first line, number of lines), and the
    first line after the last removed one; lines count from 0.
    """
    starts = F.when(F.size("lines") >= window, F.sequence(F.lit(0), F.size("lines") - window)).otherwise(F.array().cast("array<int>"))

    def hashes(at):
        lines = [F.get("lines", at + k) for k in range(window)]
        blank = reduce(lambda a, b: a & b, [F.trim(line) == "" for line in lines])
        return F.when(~blank, F.struct(F.xxhash64(*lines).alias("a"), F.xxhash64(*reversed(lines)).alias("b")))

    windows = (
        docs.select("key", "digest", F.posexplode(F.transform(starts, hashes)).alias("line", "hash"))
        .where("hash is not null")
        .select(F.struct("key", "digest", "line").alias("place"), "hash.a", "hash.b")
    )
    repeated = windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("places")).where("places > 1")
    later = (
        windows.join(repeated, ["a", "b"])
        .where("place != first")
        .select(
            "place.key",
            "place.digest",
            F.when(
                F.col("place.key").eqNullSafe(F.col("first.key")) & (F.col("place.digest") == F.col("first.digest")),
                F.greatest("place.line", F.col("first.line") + window),
            )
            .otherwise(F.col("place.line"))
            .alias("start"),
            (F.col("place.line") + window).alias("end"),
        )
    )
    before = Window.partitionBy("key", "digest").orderBy("end", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        later.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("key", "digest")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("start") > F.col("from"), F.struct("from", (F.col("start") - F.col("from")).alias("count"))))).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Shorten ``text`` and add ``n_lines`` (before) and ``n_removed``; columns of these names are replaced."""
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    packed = docs.select(F.struct(*others).alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    whole = F.split(F.col("row")[text], "\n")
    # White space behind a sentence depends on what follows it, so it isn't compared.
    compared = lambda line: F.when(F.length(line) > LONG, F.transform(pieces(line), lambda p: F.rtrim(p, F.lit(" \t")))).otherwise(F.array(line))
    left = repeated_ranges(packed.select("key", "digest", F.flatten(F.transform(whole, compared)).alias("lines")), window)
    left = left.withColumnsRenamed({"key": "own_key", "digest": "own_digest"})
    joined = packed.join(left, F.col("key").eqNullSafe(F.col("own_key")) & (F.col("digest") == F.col("own_digest")), "left")
    # Texts are cut again here, as carrying the pieces through the join would double its shuffle.
    numbered = F.flatten(F.transform(whole, lambda line, i: F.transform(pieces(line), lambda piece: F.struct(i.alias("line"), piece.alias("piece")))))
    joined = joined.withColumn("numbered", F.when(F.col("rest").isNotNull(), numbered))
    tail = F.slice("numbered", F.col("rest") + 1, F.greatest(F.size("numbered") - F.col("rest"), F.lit(0)))
    kept = F.concat(F.flatten(F.transform("gaps", lambda g: F.slice("numbered", g["from"] + 1, g["count"]))), tail)
    joined = joined.withColumn("kept", F.when(F.col("rest").isNotNull(), kept))
    # Pieces of one line follow each other directly.
    broken = lambda part, i: F.when((i > 0) & (F.get("kept.line", i - 1) != part["line"]), "\n").otherwise("")
    shortened = F.array_join(F.transform("kept", lambda part, i: F.concat(broken(part, i), part["piece"])), "")
    lines = F.when(F.col("row")[text].isNull(), 0).otherwise(F.size(whole))
    return joined.select(
        *(F.coalesce(shortened, F.col("row")[text]).alias(c) if c == text else F.col("row")[c].alias(c) for c in others),
        lines.alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(lines - F.size(F.array_distinct("kept.line"))).alias("n_removed"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without passages of three or more lines or sentences that an earlier document has."""
    return remove_repeated_lines(load(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")
