"""The check store: one typed row per check id, so redeliveries count once.

Checks are posted events whose type is exactly ``word_check``.  A check id
may arrive several times (redeliveries); the store keeps the copy with the
latest ``received_at``, ties broken by the larger ``post_seq``.  Transport
fields (``event_type``, ``post_seq``, ``received_at``) are removed and the
client time ``ts`` (epoch ms) becomes ``event_time``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistream.functions.time import MS_PER_DAY, event_time, utc_day_of_millis
from lexistream.operators.gate import checks
from lexistream.operators.keyed import latest_by_key

CHECK_FIELDS = (
    "sentence_id",
    "user_id",
    "lemma",
    "surface",
    "pos",
    "pos_en",
    "cform",
    "conjugation",
    "reading",
    "url",
)
STORE_ORDER = ("received_at", "post_seq")
EPOCH_DAY = date(1970, 1, 1)


def check_store(posted: DataFrame, columns: Sequence[str] = CHECK_FIELDS + ("ts",)) -> DataFrame:
    """Latest copy per non-NULL check id, with ``event_time`` derived from ``ts``.

    ``columns`` narrows the value columns carried through the shuffle; pass
    only what the caller reads so the scan prunes the rest.
    """
    cols = list(columns)
    need_ts = "ts" in cols
    store = latest_by_key(checks(posted), "id", order=list(STORE_ORDER), columns=cols)
    if need_ts:
        store = store.withColumn("event_time", event_time(F.col("ts")))
    return store


def store_output(store: DataFrame) -> DataFrame:
    """The store's published columns."""
    return store.select("id", *CHECK_FIELDS, "event_time")


def valid_interactions(df: DataFrame) -> DataFrame:
    """Checks usable for training: non-NULL user and lemma (``''`` passes)."""
    return df.where(F.col("user_id").isNotNull() & F.col("lemma").isNotNull())


def for_user(df: DataFrame, user_id: str | None = None) -> DataFrame:
    """Filter to one learner; ``None`` means all learners (no filter)."""
    return df if user_id is None else df.where(F.col("user_id") == F.lit(user_id))


def in_range(df: DataFrame, lo_ms: int, hi_ms: int, ts_col: str = "ts") -> DataFrame:
    """Rows whose epoch-ms time lies in [lo_ms, hi_ms], both inclusive; NULL is out."""
    return df.where(F.col(ts_col).between(F.lit(lo_ms), F.lit(hi_ms)))


def has_field(df: DataFrame, field: str) -> DataFrame:
    """Field-exists filter: NULL is out, ``''`` counts as present."""
    return df.where(F.col(field).isNotNull())


def write_day_partitioned(store: DataFrame, path: str) -> None:
    """Write a check store partitioned by the UTC day of its event time.

    Time-ranged panels then read only the days in their range (partition
    pruning) instead of the whole history.  Rows without a time land in the
    NULL partition, which no range reads.  Rows of a day are brought together
    first, so it has few files; a busy day is split over several tasks.
    """
    store.withColumn("day", utc_day_of_millis(F.col("ts"))).hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)


def read_days(spark, path: str, lo_ms: int, hi_ms: int) -> DataFrame:
    """Read the partitions of a day-partitioned store that can hold [lo_ms, hi_ms]."""
    lo_day = EPOCH_DAY + timedelta(days=lo_ms // MS_PER_DAY)
    hi_day = EPOCH_DAY + timedelta(days=hi_ms // MS_PER_DAY)
    return spark.read.parquet(path).where(F.col("day").between(F.lit(lo_day), F.lit(hi_day)))
