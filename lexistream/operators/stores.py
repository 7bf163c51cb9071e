"""Keyed stores: every batch adds versions of rows, readers see the current one per key.

    <store>/batches/batch=<name>       the versions that one batch brought
    <store>/snapshots/<time>/rows      the current row per id when the store was compacted
    <store>/snapshots/<time>/covers    the batches that this snapshot stands for

The current row of an id is the one with the latest ``received_at``, then the
larger ``post_seq``, so the order in which versions arrive doesn't matter.  A
batch that is written again replaces itself.  Rows with a NULL id are skipped.

Compaction only adds a snapshot.  ``covers`` is written last, in one step, and
readers take the newest snapshot that has it, together with the batches it
doesn't cover.  So they read equal rows before, during and after compaction,
an unfinished snapshot is never read, and a covered batch that is replayed
changes nothing.  Folders that a snapshot has replaced stay; let them expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.operators.checks import check_store
from lexistream.operators.gate import checks
from lexistream.operators.keyed import latest_by_key
from lexistream.operators.morphology import TOKEN_FIELDS
from lexistream.sources.files import finished, folders
from lexistream.sources.logs import write_batch_idempotent
from lexistream.sources.tables import POSTED_EVENTS

VERSION = ("received_at", "post_seq")
#: A result also has the number of times it was analyzed again; the latest analysis of a version counts.
RESULT_VERSION = (*VERSION, "revision")
TOKENS = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in TOKEN_FIELDS]))
RESULTS = T.StructType(
    [
        *(POSTED_EVENTS[c] for c in ("id", "text", "url", "title", "ts")),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("token_count", T.IntegerType()),
        T.StructField("tokens", TOKENS),
        *(POSTED_EVENTS[c] for c in VERSION),
        T.StructField("revision", T.IntegerType()),
    ]
)
#: Where a stored row lies, which tells rows of equal versions apart.
PLACE = T.StructField("place", T.StructType([T.StructField("file_name", T.StringType()), T.StructField("row_index", T.LongType())]))
RESULT_COLUMNS = tuple(c for c in RESULTS.names if c not in RESULT_VERSION)


def latest_snapshot(spark: SparkSession, store_path: str) -> tuple[str | None, set[str]]:
    """The newest finished snapshot and the batches it covers."""
    for name in reversed(folders(spark, f"{store_path}/snapshots")):
        snapshot = f"{store_path}/snapshots/{name}"
        if finished(spark, f"{snapshot}/covers"):
            return snapshot, {r["batch"] for r in spark.read.schema("batch string").parquet(f"{snapshot}/covers").collect()}
    return None, set()


def _read(spark: SparkSession, schema: T.StructType, *paths: str) -> DataFrame:
    place = F.struct("_metadata.file_name", "_metadata.row_index").alias("place")
    return spark.read.schema(schema).parquet(*paths).select(*schema.names, place)


def _versions(spark: SparkSession, store_path: str, schema: T.StructType) -> tuple[DataFrame, set[str]]:
    snapshot, covered = latest_snapshot(spark, store_path)
    later = {b for b in folders(spark, f"{store_path}/batches") if b not in covered and finished(spark, f"{store_path}/batches/{b}")}
    rows = spark.createDataFrame([], T.StructType([*schema, PLACE])).withColumn("from_snapshot", F.lit(False))
    if later:
        batches = _read(spark, schema, *(f"{store_path}/batches/{b}" for b in sorted(later)))
        rows = rows.union(batches.withColumn("from_snapshot", F.lit(False)))
    if snapshot:
        rows = rows.union(_read(spark, schema, f"{snapshot}/rows").withColumn("from_snapshot", F.lit(True)))
    return rows, covered | later


def read_versions(spark: SparkSession, store_path: str, schema: T.StructType) -> DataFrame:
    """All rows that decide the store's current state, with ``from_snapshot``."""
    return _versions(spark, store_path, schema)[0].drop("place")


def _latest(rows: DataFrame, order: list[str]) -> DataFrame:
    """The current row per id.

    Versions are compared without their rows, since token lists are far larger
    in memory than on disk.  Only ids with several versions have rows to leave out.
    """
    several = latest_by_key(rows, "id", order=[*order, "place"], columns=["place"], count_as="n_versions").where("n_versions > 1")
    several = several.select("id", F.col("place").alias("latest")).hint("shuffle_hash")
    return rows.where("id is not null").join(several, "id", "left").where("latest is null or latest = place").drop("latest", "place")


def digest(value: Column) -> Column:
    """SHA-256 of a list or struct, to compare it where the value itself isn't needed; NULL stays NULL."""
    return F.sha2(F.to_json(value), 256)


def current_versions(spark: SparkSession, store_path: str, schema: T.StructType, digests: Sequence[str] = ()) -> DataFrame:
    """The current row per id with its version and ``from_snapshot``, which wins over an equal version in a batch.

    The columns in ``digests`` come as their ``digest``, taken where the rows are
    read, so that the values themselves are never shuffled.
    """
    order = [c for c in RESULT_VERSION if c in schema.names]
    rows = _versions(spark, store_path, schema)[0].withColumns({c: digest(F.col(c)) for c in digests})
    return _latest(rows, [*order, "from_snapshot"])


def compact(spark: SparkSession, store_path: str, schema: T.StructType) -> None:
    """Write a snapshot of the current rows that readers combine with later batches."""
    rows, covered = _versions(spark, store_path, schema)
    snapshot = f"{store_path}/snapshots/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    _latest(rows, [c for c in RESULT_VERSION if c in schema.names]).select(schema.names).write.parquet(f"{snapshot}/rows")
    spark.createDataFrame([(b,) for b in sorted(covered)], "batch string").coalesce(1).write.parquet(f"{snapshot}/covers")


def _add_batch(rows: DataFrame, schema: T.StructType, store_path: str, batch_id: int | str) -> None:
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    write_batch_idempotent(rows.where(F.col("id").isNotNull()).select(*columns), f"{store_path}/batches", batch_id)


def upsert_checks(posted: DataFrame, store_path: str, batch_id: int | str) -> None:
    """Write the checks of one batch of events to the check store; a repeated batch replaces itself."""
    _add_batch(checks(posted), POSTED_EVENTS, store_path, batch_id)


def read_checks(spark: SparkSession, store_path: str) -> DataFrame:
    """The current row per check id over all batches."""
    return check_store(read_versions(spark, store_path, POSTED_EVENTS))


def upsert_results(results: DataFrame, store_path: str, batch_id: int | str | None = None) -> None:
    """Write result rows (with ``received_at`` and ``post_seq``) to the result store as one batch.

    Columns that a kind of result lacks, such as the tokens of a rejected
    sentence, may be missing.
    """
    _add_batch(results, RESULTS, store_path, uuid.uuid4().hex if batch_id is None else batch_id)


def read_results(spark: SparkSession, store_path: str) -> DataFrame:
    """The current result per sentence id; a later version replaces an earlier one."""
    return current_versions(spark, store_path, RESULTS).select(*RESULT_COLUMNS)
