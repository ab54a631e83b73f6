"""Convert Arrow columns to flat NumPy arrays and split them into slices bounded independently of Spark's batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20
SLICE_ROWS = 10_000


def iter_slice_bounds(
    column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for consecutive slices of a string or integer list column.

    A value larger than `max_bytes` gets its own slice. Unused Arrow memory is released after each slice, because
    the allocator would otherwise retain it for the lifetime of the worker.
    """
    if pa.types.is_list(column.type):
        sizes = 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    else:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(column):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        length = min(max(rows_within_limit, 1), max_rows)
        yield start, length
        pa.default_memory_pool().release_unused()
        start += length


def slice_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most about `max_bytes` of `column`."""
    for batch in batches:
        for start, length in iter_slice_bounds(batch[column], max_bytes):
            yield batch.slice(start, length)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies `func` to size-bounded slices."""

    def apply_to_slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, length in iter_slice_bounds(column, max_bytes, max_rows):
                yield func(column.slice(start, length))

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the end. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sizes_to_run_positions(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the position of each element within its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_runs(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(sorted_keys[0]), bool)
    is_run_start[:1] = True
    for key in sorted_keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))
