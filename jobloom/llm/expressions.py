"""Helpers for operators implemented entirely as Spark SQL expressions."""

import codecs
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    from_json,
    inline,
    lit,
    sequence,
    size,
    substring,
    transform,
    zip_with,
)

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested value, whereas `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a short list of rows that executors can read without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running totals of an int array under `combine`, whose identity must be 0.

    Appending to an array copies it, so the totals are computed in blocks to stay cheap for very long arrays.
    """

    def running_totals(values: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(values, array(lit(0)), append_total)

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: running_totals(F.slice(values, start, _SCAN_BLOCK_SIZE)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda total: combine(carry, total)
            )

        carries = F.slice(
            running_totals(transform(blocks, lambda block: element_at(block, -1))),
            1,
            size(blocks),
        )
        return concat(array(lit(0)), flatten(zip_with(blocks, carries, apply_carry)))

    return let(let(numbers, scan_blocks), merge_blocks)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so that `between` can slice it without scanning from the start."""
    return encode(text, "UTF-32")


def between(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring in the zero-based range [`start`, `end`) of text encoded by `to_code_points`."""
    span_bytes = substring(code_points, 4 * start + 1, 4 * (end - start))
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
