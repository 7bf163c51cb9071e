"""Run a function over the texts of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text handed over at once; a longer text comes alone.
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, text: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        if last > first:
            yield batch.slice(first, last - first)


def map_texts(
    docs: DataFrame,
    text: str,
    outputs: str,
    prepare: Callable[[], Callable[[pa.Array], list]],
    keep: list[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``outputs`` (a DDL schema), computed from each row's whole text.

    ``prepare`` runs once in a task and returns the function that turns an
    Arrow array of texts into one array or list per output.  ``keep`` names the
    input columns to return (default: all); one named like an output is
    replaced by it.
    """
    added = T.StructType.fromDDL(outputs)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([*(docs.schema[c] for c in kept), *added])
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            compute = compute or prepare()
            for part in slices(batch, text, slice_bytes):
                new = [pa.array(x, t) if not isinstance(x, pa.Array) else x.cast(t) for x, t in zip(compute(part.column(text)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=[*kept, *added.names])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
