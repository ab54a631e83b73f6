"""Partitioning, join and aggregation helpers that keep work balanced under data skew."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from jobloom.storage import materialize

T = TypeVar("T")

BROADCAST_BYTES = 8 * 2**20

# Spark never creates input splits smaller than MIN_SPLIT_BYTES, and cannot split a Parquet row group.
MIN_SPLIT_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20

# Row count threshold for hot keys. The number of hot keys is capped because their aggregates are broadcast.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100_000

# Maximum Bloom filter size in 64-bit words. With 2 million keys, the false positive rate is about 1 in 150.
BLOOM_FILTER_WORDS = 2**19


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small; otherwise leave the join strategy to AQE."""
    return broadcast(df) if estimate_size_bytes(df) <= BROADCAST_BYTES else df


def broadcast_if_measured_small(materialized_df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but measure the size, which Spark cannot estimate for a materialized aggregate."""
    size_bytes = (
        materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).collect()[0][0]
        or 0
    )
    return (
        broadcast(materialized_df) if size_bytes <= BROADCAST_BYTES else materialized_df
    )


def spread(df: DataFrame, split_bytes: int = MIN_SPLIT_BYTES) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy work. Large and streaming inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if not df.isStreaming and estimate_size_bytes(df) < cores * split_bytes
        else df
    )


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for a step whose output is far larger than its input, which Spark cannot predict."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_first_row_per_key(
    df: DataFrame, key: str | list[str], order: Column | str
) -> DataFrame:
    """Return the first row for each key, sorted by `order`.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each task shuffles at most
    one row per key, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    row_id: str,
    hot_rows: int = HOT_KEY_ROWS,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a skew-tolerant window partitioned by the non-null `key`.

    The largest groups are aggregated map-side and their aggregates broadcast; their rows are then salted with the
    unique `row_id`. The remaining groups use the window, and none of them exceeds the larger of `hot_rows` rows and
    1/`MAX_HOT_KEYS` of the table. `df` is scanned twice.
    """
    return with_nested_group_aggregates(df, row_id, {key: aggregates}, hot_rows)


def with_nested_group_aggregates(
    df: DataFrame,
    row_id: str,
    levels: Mapping[str, Mapping[str, Column]],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply `with_group_aggregates` to a hierarchy of keys, ordered from coarsest to finest, in one shuffle.

    Rows in a hot group are salted with the next key, or with `row_id` at the last level.
    """
    salted_df = df
    salt_columns = []
    all_aggregates = {}
    for key, next_key in pairwise([*levels, row_id]):
        # Hash long string keys so that the broadcast is bounded in bytes as well as in rows.
        join_key = col(key)
        if isinstance(df.schema[key].dataType, StringType):
            join_key = when(octet_length(key) < 64, join_key).otherwise(sha2(key, 256))
        count_column, aggregates = f"_rows_of_{key}", (
            agg.alias(f"_hot_{name}") for name, agg in levels[key].items()
        )
        groups = (
            df.groupBy(key)
            .agg(count("*").alias(count_column), *aggregates)
            .filter(col(count_column) > hot_rows)
        )
        hot_keys = (
            groups.withColumn(f"_short_{key}", join_key)
            .drop(key)
            .orderBy(desc(count_column))
            .limit(MAX_HOT_KEYS)
        )
        salted_df = salted_df.join(
            broadcast(hot_keys), join_key == col(f"_short_{key}"), "left"
        )
        salted_df = salted_df.withColumn(
            f"_part_of_{key}", when(isnotnull(count_column), col(next_key))
        )
        salt_columns.append(f"_part_of_{key}")
    # Only salt a subgroup if all its parent groups are salted; otherwise their window aggregates would be incomplete.
    for parent_salt, child_salt in pairwise(salt_columns):
        salted_df = salted_df.withColumn(
            child_salt, when(isnotnull(parent_salt), col(child_salt))
        )

    for depth, aggregates in enumerate(levels.values(), start=1):
        window = Window.partitionBy(*list(levels)[:depth], *salt_columns)
        salted_df = salted_df.withColumns(
            {
                name: coalesce(f"_hot_{name}", agg.over(window))
                for name, agg in aggregates.items()
            }
        )
        all_aggregates |= aggregates
    return salted_df.select(*df.columns, *all_aggregates)


def apply_bloom_filter(
    df: DataFrame,
    key: Column | str,
    keys_df: DataFrame,
    how: str = "left_semi",
    key_count: int | None = None,
) -> DataFrame:
    """Filter `df` without shuffling it, using a Bloom filter built from `keys_df` (one column, same type as `key`).

    `left_semi` returns all matching rows plus a few false positives; `left_anti` returns the rest. The filter has a
    bounded size, so it can be broadcast for any number of keys, and only rows that pass it need to be shuffled later.
    If `key_count` is given, a smaller filter is used where possible.
    """
    num_words = (
        BLOOM_FILTER_WORDS
        if key_count is None
        else min(2 ** (key_count // 4).bit_length(), BLOOM_FILTER_WORDS)
    )

    def get_word_index_and_mask(value: Column | str) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        bit_positions = (
            shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        return hashed.bitwiseAND(num_words - 1), reduce(
            lambda acc, x: acc.bitwiseOR(x), bit_masks
        )

    word_index, mask = get_word_index_and_mask(keys_df[0])
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word_index, mask = get_word_index_and_mask(df[key] if isinstance(key, str) else key)
    return df.join(
        broadcast(bloom),
        (word_index == bloom["_word"]) & (mask.bitwiseAND(bloom["_bits"]) == mask),
        how,
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per `within` group without a single-partition sort. `order` must be a total order.

    The rows are range-partitioned and sorted once. Only one row per partition and group goes through a window, to
    compute its offset from the number of preceding rows.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order).withColumns(
            {"_part": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    if not within and sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.select((col(name) + 1).alias(name), *df.columns)

    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_row_count = coalesce(F.sum("_rows").over(preceding_partitions), lit(0))
    offsets = (
        sorted_df.groupBy(*within, "_part")
        .agg(count("*").alias("_rows"), F.min(name).alias("_first"))
        .select(
            *within, "_part", (preceding_row_count + 1 - col("_first")).alias("_shift")
        )
    )
    joined_df = join_null_safe(
        sorted_df, offsets if within else broadcast(offsets), [*within, "_part"]
    )
    return joined_df.select((col(name) + col("_shift")).alias(name), *df.columns)


def with_rank(
    df: DataFrame, name: str, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Like `with_row_number`, but cast the row number to int for use in reports."""
    return with_row_number(df, name, order, within).withColumn(
        name, col(name).cast("int")
    )


def cross_join_axes(row_axis: DataFrame, column_axis: DataFrame) -> DataFrame:
    """Cross join the two pre-aggregated axes of a report matrix, for reports that include empty cells.

    The matrix is split into tiles and each axis value is replicated across its row or column of tiles, so neither axis
    has to fit in one task. The partition count is explicit because Spark would size it by the axes, not their product.
    """
    num_partitions = get_num_partitions(row_axis.sparkSession)
    tile_keys = ["_tile_row", "_tile_column"]
    tiles_per_axis = 2 * math.isqrt(num_partitions) + 2

    def replicate_to_tiles(
        axis: DataFrame, hash_column: str, replica_column: str
    ) -> DataFrame:
        return axis.select(
            "*",
            pmod(F.hash(axis.columns[0]), lit(tiles_per_axis)).alias(hash_column),
            explode(sequence(lit(0), lit(tiles_per_axis - 1))).alias(replica_column),
        ).repartition(num_partitions, *tile_keys)

    return (
        replicate_to_tiles(row_axis, *tile_keys)
        .join(replicate_to_tiles(column_axis, *reversed(tile_keys)), tile_keys)
        .drop(*tile_keys)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def run_concurrently(spark: SparkSession, **actions: Callable[[], T]) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
