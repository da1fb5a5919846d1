"""Running NumPy code on Arrow batches, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm.columns import with_struct_fields

SLICE_BYTES = 2**19


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text or binary array, of about ``slice_bytes`` or one long value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    cuts = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    for start, stop in pairwise([0, *cuts, len(values)]):
        yield values[start:stop]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def pack_binary_array(items: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values that hold the bytes of so many consecutive items each."""
    offsets = (np.append(0, np.cumsum(counts)) * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def with_arrow_columns(
    rows: DataFrame,
    value: Column,
    describe: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``describe`` computes from slices of ``value``.

    Only that value travels to Python, and nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in iter_slices(values, slice_bytes):
                yield pa.record_batch(
                    describe(part), schema=arrow_schema
                ).to_struct_array()

    # The mark keeps the optimizer from copying the call into a later filter.
    return with_struct_fields(rows, described.asNondeterministic()(value))
