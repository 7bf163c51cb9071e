"""Explicit schemas and readers for the reading aid's tables.

Every table is read with a fixed ``StructType`` so a missing column surfaces
as NULLs rather than as a silently different inferred schema, and so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REC_ITEM = T.StructType(
    [T.StructField("lemma", T.StringType()), T.StructField("score", T.FloatType())]
)

POSTED_EVENTS = T.StructType(
    [
        T.StructField("post_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("sentence_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("surface", T.StringType()),
        T.StructField("reading", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("pos_en", T.StringType()),
        T.StructField("cform", T.StringType()),
        T.StructField("conjugation", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("surface", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("kana", T.StringType()),
        T.StructField("pos1", T.StringType()),
        T.StructField("ctype", T.StringType()),
        T.StructField("cform", T.StringType()),
    ]
)

TOKEN_TAPS = T.StructType(
    [
        T.StructField("sentence_id", T.StringType()),
        T.StructField("token_index", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

SELECTIONS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

RESULT_ARRIVALS = T.StructType(
    [
        T.StructField("sentence_id", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

REC_HISTORY = T.StructType(
    [
        T.StructField("write_seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("recs", T.ArrayType(REC_ITEM)),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "posted_events": POSTED_EVENTS,
    "lexicon": LEXICON,
    "token_taps": TOKEN_TAPS,
    "selections": SELECTIONS,
    "result_arrivals": RESULT_ARRIVALS,
    "rec_history": REC_HISTORY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of Parquet files for table ``name`` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
