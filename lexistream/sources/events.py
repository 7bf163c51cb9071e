"""The collector's JSON feed: one JSON object per line, sentences and checks mixed.

Lines are read as text and decoded against the superset schema with
``from_json``: members outside the schema are ignored, a malformed line
becomes a row of NULLs instead of failing the job, and the same reader
serves a bounded folder or an unbounded stream of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexistream.operators.envelope import decode

# The posted body: every field either kind of event may carry.
EVENT_BODY = T.StructType(
    [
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

TRANSPORT_FIELDS = ("@timestamp", "@version")


def read_events(spark: SparkSession, path: str, streaming: bool = False, schema: T.StructType = EVENT_BODY) -> DataFrame:
    """Read JSON-lines event files and decode each line against ``schema``."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path)
    return decode(lines, schema, value_col="value")


def strip_transport(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop shipper metadata (``@timestamp``, ``@version``) and any ``extra`` columns."""
    return df.drop(*[c for c in (*TRANSPORT_FIELDS, *extra) if c in df.columns])


def with_arrival(df: DataFrame, seq_col: str = "post_seq") -> DataFrame:
    """Stamp rows read from a feed with a receive time and an arrival sequence."""
    return df.withColumn("received_at", F.current_timestamp()).withColumn(seq_col, F.monotonically_increasing_id())
