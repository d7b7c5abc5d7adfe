"""Helpers for applying vectorized functions to a column in size-bounded slices."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

SliceTransform = Callable[[pa.Array], Mapping[str, Any]]


def map_slices(
    column: Column, schema: str, make_transform: Callable[[], SliceTransform]
) -> Column:
    """Compute a struct column by transforming each slice of ``column`` in an Arrow UDF.

    ``make_transform`` is called once per task. The resulting transform receives about 1 MB of
    complete values, or a single larger value, and returns an array for each field of ``schema``.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for batch_slice in iter_slices(batch):
                result = transform(batch_slice)
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not rerun it in each filter on its output.
    return F.arrow_udf(transform_batches, return_type).asNondeterministic()(column)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, splitting as the total size reaches each ``SLICE_BYTES`` multiple."""
    slice_ids = np.cumsum(_sizes(values)) // SLICE_BYTES
    slice_starts = np.flatnonzero(run_starts(slice_ids))
    for start, stop in pairwise([*slice_starts, len(values)]):
        yield values[start:stop]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, along with their offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    maxima = np.zeros(len(non_empty), values.dtype)
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_struct(values.type):
        return sum(_sizes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        lengths = values.value_lengths().fill_null(0).to_numpy()
        if pa.types.is_primitive(values.type.value_type):
            return 8 * lengths.astype(np.int64)
        return segment_sum(_sizes(values.flatten()), lengths_to_offsets(lengths))
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
