"""Keyed current state over append-only data: the latest row per key.

A store that overwrites documents by id is, on an append-only log, the row
with the greatest version per key.  ``max_by`` over a struct keeps this an
aggregate with a map-side partial step, so a key that holds a third of
all rows is reduced before the shuffle instead of landing whole in one task
(which a ``row_number`` window would do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per non-NULL key: the row whose ``order`` columns are greatest.

    ``order`` is compared left to right (a struct comparison), so pass a
    unique tie-breaker last.  ``columns`` are the value columns to keep
    (default: all non-key columns).  ``count_as`` adds the number of rows the
    key had.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    aggs = [
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_latest")
    ]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = kept.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols], *([count_as] if count_as else []))
