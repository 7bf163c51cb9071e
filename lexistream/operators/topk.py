"""Top-k terms by count, overall or per group (the kernel of every panel).

Order is count descending, then the key ascending in code-point order; NULL
keys are left out and ``''`` is a key.  Counting is a hash aggregate with a
partial step before the shuffle, so hot terms are pre-aggregated.  Per-group
cuts use ``row_number`` with a ``rank <= n`` filter, which Spark turns into a
``WindowGroupLimit`` that trims each group before the window shuffle; global
cuts become a ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_terms(df: DataFrame, field: str, by: Sequence[str] = (), count_col: str = "n_checks") -> DataFrame:
    kept = df.where(F.col(field).isNotNull())
    for b in by:
        kept = kept.where(F.col(b).isNotNull())
    return kept.groupBy(*by, field).agg(F.count(F.lit(1)).alias(count_col))


def rank_top(counts: DataFrame, field: str, n: int, by: Sequence[str] = (), count_col: str = "n_checks") -> DataFrame:
    """Rank already-counted terms and keep the top ``n`` (per group when ``by``)."""
    order = [F.col(count_col).desc(), F.col(field).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so a single-partition window is harmless here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_terms(
    df: DataFrame, field: str, n: int, by: Sequence[str] = (), count_col: str = "n_checks"
) -> DataFrame:
    """Count rows per ``field`` (per ``by`` group) and keep the top ``n`` with a 1-based rank."""
    return rank_top(count_terms(df, field, by, count_col), field, n, by, count_col)
