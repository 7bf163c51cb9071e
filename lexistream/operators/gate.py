"""Routing and the language gate of the collector.

Order of the gate: route checks away, drop missing or empty text, normalise,
drop if now empty, then test the script.  Checks carry no text, so gating
before routing would drop them all.  Every input row ends in exactly one of
``check``, ``dropped``, ``accepted`` or ``rejected``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistream.functions.text import has_japanese, normalize_text
from lexistream.operators.keyed import latest_by_key

CHECK_TYPE = "word_check"
NO_JAPANESE = "no_japanese"


def is_check(event_type_col: str = "event_type"):
    """Exactly ``word_check`` (case and spaces matter) marks a check; NULL is not one."""
    return F.col(event_type_col).eqNullSafe(F.lit(CHECK_TYPE))


def route_events(df: DataFrame) -> DataFrame:
    """Add ``route``: 'check' for checks, 'sentence' for anything else."""
    return df.withColumn("route", F.when(is_check(), "check").otherwise("sentence"))


def checks(df: DataFrame) -> DataFrame:
    return df.where(is_check())


def sentences(df: DataFrame) -> DataFrame:
    return df.where(~is_check())


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``route``, ``clean_text``, ``outcome`` and ``reason`` to posted events."""
    clean = normalize_text(F.col("text"))
    kept = F.col("text").isNotNull() & (F.col("text") != "") & (clean != "")
    outcome = (
        F.when(is_check(), "check")
        .when(~kept, "dropped")
        .when(has_japanese(clean), "accepted")
        .otherwise("rejected")
    )
    return (
        route_events(df)
        .withColumn("outcome", outcome)
        .withColumn(
            "clean_text", F.when(F.col("outcome").isin("accepted", "rejected"), clean)
        )
        .withColumn("reason", F.when(F.col("outcome") == "rejected", F.lit(NO_JAPANESE)))
    )


def drop_blank(df: DataFrame) -> DataFrame:
    """Drop sentences whose text is missing, empty, or empty once normalised."""
    clean = normalize_text(F.col("text"))
    return df.where(F.col("text").isNotNull() & (F.col("text") != "") & (clean != ""))


def gate_sentences(df: DataFrame) -> DataFrame:
    """Gate sentence rows: store the normalised text and mark accepted or rejected."""
    gated = drop_blank(df).withColumn("text", normalize_text(F.col("text")))
    ok = has_japanese(F.col("text"))
    return gated.withColumn("status", F.when(ok, "accepted").otherwise("rejected")).withColumn(
        "reason", F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(NO_JAPANESE))
    )


def split_rejected(gated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows go on to analysis; rejected rows skip it."""
    return gated.where(F.col("status") == "accepted"), gated.where(F.col("status") == "rejected")


def latest_gated_sentences(posted: DataFrame, count_as: str | None = None) -> DataFrame:
    """The current gated sentence per id: latest received_at, then larger post_seq."""
    gated = gate_sentences(sentences(posted).where(F.col("id").isNotNull()))
    return latest_by_key(
        gated,
        "id",
        order=["received_at", "post_seq"],
        columns=["text", "url", "title", "ts", "status", "reason", "received_at", "post_seq"],
        count_as=count_as,
    )
