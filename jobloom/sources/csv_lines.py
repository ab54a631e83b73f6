"""Assemble CSV lines into numbered records, processing the blocks (input splits) of each file in parallel.

Quoted fields can contain newlines, so a block's initial quote state cannot be determined in isolation. A first pass
counts each block's records for both possible states. These per-block summaries then resolve the actual state and the
record offset, and lines are concatenated within their partition. Only headers and records that span a block boundary
are shuffled.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    last,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from jobloom.distribute import broadcast_if_measured_small
from jobloom.storage import materialize

_QUOTED = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^",][^,]*)?'
_UNCLOSED_LAST_FIELD = f'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}'
# Match a line that ends inside quotes, given that it starts outside (first pattern) or inside (second pattern) quotes.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_LAST_FIELD}$",
    f'^{_QUOTED}(?:"{_UNQUOTED},{_UNCLOSED_LAST_FIELD})?$',
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_numbered_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return file metadata (file_id, run_date, data_records, header) and data records (file_id, row_no, record).

    `lines_df` is a file scan with columns file_id, run_date, block (the split's start offset), line_order and line.
    """
    block_keys = ["file_id", "block"]
    stats_schema = "ends_if_out boolean, ends_if_in boolean, records_if_out long, records_if_in long"
    blocks_df = materialize(
        lines_df.mapInArrow(
            _summarize_blocks,
            f"file_id string, run_date date, block long, {stats_schema}",
        )
        .withColumn("inside", _block_starts_in_quotes())
        .withColumn(
            "records",
            when(col("inside"), col("records_if_in")).otherwise(col("records_if_out")),
        )
        .withColumn(
            "earlier",
            F.sum("records").over(Window.partitionBy("file_id").orderBy("block"))
            - col("records"),
        )
    )
    block_states_df = blocks_df.select(*block_keys, "inside", "earlier")
    joined_df = lines_df.join(
        maybe_broadcast_df := broadcast_if_measured_small(block_states_df), block_keys
    )
    if maybe_broadcast_df is block_states_df:
        joined_df = joined_df.repartition(*block_keys).sortWithinPartitions(
            *block_keys, "line_order"
        )

    def build_records(at_edges: bool) -> DataFrame:
        return joined_df.mapInArrow(
            partial(_assemble_records, at_edges),
            "file_id string, block long, row_no int, record string",
        )

    sorted_fragments = sort_array(collect_list(struct("block", "record")))["record"]
    reassembled_df = materialize(
        build_records(True)
        .groupBy("file_id", "row_no")
        .agg(array_join(sorted_fragments, "\n").alias("record"))
    )
    record = col("record")
    trimmed_record = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    files_df = blocks_df.groupBy("file_id", "run_date").agg(
        (F.sum("records") - 1).alias("data_records")
    )
    return (
        files_df.join(
            reassembled_df.filter("row_no = 0").select(
                "file_id", trimmed_record.alias("header")
            ),
            "file_id",
            "left",
        ),
        build_records(False)
        .drop("block")
        .union(reassembled_df.filter("row_no > 0"))
        .withColumn("record", trimmed_record),
    )


def _block_starts_in_quotes() -> Column:
    """Return whether each block starts inside quotes, applying the `_scan_quote_states` logic to a file's blocks."""
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_if_out = col("ends_if_out")
    ends_if_in = col("ends_if_in")
    toggle_count = count_if(ends_if_out & ~ends_if_in).over(preceding_window)
    reset_parity = last(
        when(ends_if_out == ends_if_in, ends_if_out.cast("int") + toggle_count),
        ignorenulls=True,
    ).over(preceding_window)
    return (coalesce(reset_parity, lit(0)) + toggle_count) % 2 == 1


def _scan_quote_states(
    lines: pa.Array, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state before each line and after the last one, and a mask of the lines that start a record.

    Each line preserves the state, toggles it, or resets it to a fixed value. The current state is therefore the value
    of the most recent reset, inverted once for each toggle since.
    """
    ends_if_out, ends_if_in = (
        np.append(in_quotes, pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    toggle_counts = np.cumsum(ends_if_out & ~ends_if_in)
    last_reset_idx = np.maximum.accumulate(
        np.where(ends_if_out == ends_if_in, np.arange(len(toggle_counts)), 0)
    )
    quote_states = (
        ends_if_out[last_reset_idx] + toggle_counts - toggle_counts[last_reset_idx]
    ) % 2 == 1
    return quote_states, ~quote_states[:-1] & ~np.asarray(
        pc.is_in(lines, pa.array(["", "\r"]))
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_id", "block")
            )
        )
        return (
            batch[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            )
        )

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    return groupby(
        chunks,
        lambda chunk: chunk[:1].drop_columns(["line_order", "line"]).to_pylist()[0],
    )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, chunks in _group_by_block(batches):
        end_states, record_counts = {"out": False, "in": True}, {"out": 0, "in": 0}
        for chunk in chunks:
            scan_results = {
                in_quotes: _scan_quote_states(chunk["line"], in_quotes)
                for in_quotes in set(end_states.values())
            }
            for case, in_quotes in end_states.items():
                quote_states, is_record_start = scan_results[in_quotes]
                end_states[case], record_counts[case] = bool(
                    quote_states[-1]
                ), record_counts[case] + int(is_record_start.sum())
        stats = {f"ends_if_{case}": end_states[case] for case in end_states} | {
            f"records_if_{case}": record_counts[case] for case in end_states
        }
        yield pa.RecordBatch.from_pylist([block | stats])


def _assemble_records(
    at_edges: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield data records contained in one block, or headers and cross-block record fragments if `at_edges` is set."""

    def build_batch(
        block: dict, row_numbers: np.ndarray, records: pa.Array
    ) -> pa.RecordBatch:
        key_columns = {
            name: pa.repeat(block[name], len(records)) for name in ("file_id", "block")
        }
        return pa.record_batch(
            key_columns | {"row_no": row_numbers.astype(np.int32), "record": records}
        )

    for block, chunks in _group_by_block(batches):
        in_quotes = block["inside"]
        next_row_no = block["earlier"] - block["inside"]
        partial_record = pa.array([], pa.string())
        for chunk in chunks:
            quote_states, is_record_start = _scan_quote_states(chunk["line"], in_quotes)
            is_record_line = quote_states[:-1] | is_record_start
            lines = pa.concat_arrays(
                [partial_record, chunk["line"].filter(is_record_line)]
            )
            offsets = np.unique(
                [
                    0,
                    *np.flatnonzero(is_record_start[is_record_line])
                    + len(partial_record),
                    len(lines),
                ]
            )
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            in_quotes = bool(quote_states[-1])
            row_numbers = np.arange(next_row_no, next_row_no + len(records) - in_quotes)
            output_mask = (row_numbers < max(block["earlier"], 1)) == at_edges
            yield build_batch(block, row_numbers, records[: len(row_numbers)]).filter(
                output_mask
            )
            next_row_no = next_row_no + len(row_numbers)
            partial_record = records[len(row_numbers) :]
        if in_quotes and at_edges:
            yield build_batch(block, np.array([next_row_no]), partial_record)
