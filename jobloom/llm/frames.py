"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from jobloom.distribute import (
    BLOOM_FILTER_WORDS,
    broadcast_if_measured_small,
    apply_bloom_filter,
)
from jobloom.storage import materialize

# With a few numeric columns, this many rows make a broadcast hash table of about 10 MB.
BROADCAST_ROWS = 100_000
# Above this many keys, the Bloom filter passes about half of all rows and is not worth a second scan.
SIEVE_ROWS = 32 * BLOOM_FILTER_WORDS


def text_or_empty(name: str = "text") -> Column:
    """Return a column as a string, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any existing columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def broadcast_if_few_rows(narrow_df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of a few numeric columns if its row count is small; else use a shuffle join."""
    return broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df


def join_narrow_table(
    df: DataFrame, narrow_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table of a few numeric columns to a large `df` on integer keys, minimizing the shuffle.

    If `narrow_df` is too large to broadcast, only the rows that pass a Bloom filter of its keys are shuffled. If it
    would also saturate that filter, `df` is scanned and shuffled once. The column order of `df` is preserved.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: unique_column_name(df, f"_other_{key}") for key in keys}
    right_df = narrow_df.withColumnsRenamed(aliases)
    join_condition = [col(key) == col(alias) for key, alias in aliases.items()]
    if (row_count := narrow_df.count()) <= BROADCAST_ROWS:
        return df.join(broadcast(right_df), join_condition, how).drop(*aliases.values())
    if row_count > SIEVE_ROWS:
        return df.join(right_df, join_condition, how).drop(*aliases.values())

    first_key = col(keys[0]).cast("long")
    candidates_df, unmatched_df = (
        apply_bloom_filter(
            df, first_key, narrow_df.select(first_key), join_type, row_count
        )
        for join_type in ("left_semi", "left_anti")
    )
    joined_df = candidates_df.join(right_df, join_condition, how).drop(
        *aliases.values()
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def sample_per_class(df: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """Sample by hash up to `size` rows with distinct keys for each non-null label, numbered in `sample_rank`.

    Each class is first downsampled to a few times `size`, so the rows per task do not grow with the table.
    """
    count_col = unique_column_name(df, "_class_rows")
    key_hash = pmod(xxhash64(key), lit(2**40))
    class_counts_df = broadcast_if_measured_small(
        materialize(df.groupBy(label).agg(count("*").alias(count_col)))
    )
    downsampled_df = (
        df.join(class_counts_df, label)
        .filter(key_hash / 2**40 < (2 * size + 100) / col(count_col))
        .drop(count_col)
    )
    rank = row_number().over(Window.partitionBy(label).orderBy(key_hash, key))
    return (
        downsampled_df.dropDuplicates([label, key])
        .withColumn("sample_rank", rank)
        .filter(col("sample_rank") <= size)
    )


def sample_excerpt(text: Column, seed: Column | str, length: int) -> Column:
    """Return a substring of at most `length` characters, starting at an offset determined by `seed`."""
    n_offsets = greatest(F.length(text) - length + 1, lit(1))
    return substring(
        text, (pmod(xxhash64(seed, lit(length)), n_offsets) + 1).cast("int"), length
    )
