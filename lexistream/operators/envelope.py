"""JSON envelopes of the keyed logs: encode rows as ``(key, value)`` and decode them back.

``to_json`` leaves NULL members out and keeps non-ASCII text as it is;
``from_json`` ignores members that are not in the schema and turns a
malformed record into all-NULL fields, so one bad message never stops a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def encode(df: DataFrame, key: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Encode each row as a keyed JSON message with the given fields in order."""
    return df.select(
        *keep,
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"),
    )


def decode_value(value: Column, schema: T.StructType) -> Column:
    """Parse a JSON text (or bytes) against a fixed schema."""
    return F.from_json(value.cast("string"), schema)


def decode(df: DataFrame, schema: T.StructType, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode a column of JSON messages into the schema's fields, one row per message."""
    parsed = df.select(*keep, decode_value(F.col(value_col), schema).alias("_e"))
    return parsed.select(*keep, *[F.col(f"_e.{f.name}").alias(f.name) for f in schema.fields])
