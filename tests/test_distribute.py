import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id

from jobloom import distribute
from jobloom.operators.components import connected_components
from tests import brute_force
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_aggregates_are_correct_and_hot_key_is_spread_across_partitions(spark):
    keys = {n: 0 if n % 2 else n // 10 for n in range(4000)}
    df = spark.createDataFrame(list(keys.items()), "id long, key long")
    aggregated_df = distribute.with_group_aggregates(
        df, "key", "id", hot_rows=100, size=F.count("*"), last=F.max("id")
    )

    sizes = Counter(keys.values())
    max_ids = {key: n for n, key in keys.items()}
    assert to_sorted_tuples(aggregated_df) == [
        (n, key, sizes[key], max_ids[key]) for n, key in keys.items()
    ]
    rows_per_task = Counter(
        row.task
        for row in aggregated_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 4000 / 5


def test_nested_aggregates_shuffle_rows_once_with_skew_at_any_level(spark):
    keys = {
        n: (
            ("x" * 100, f"x{n % 40 * (n % 4)}")
            if n < 2000
            else (str(n // 10), str(n // 5))
        )
        for n in range(4000)
    }
    df = spark.createDataFrame(
        [(n, *row_keys) for n, row_keys in keys.items()],
        "id long, outer string, inner string",
    )
    levels = {
        "outer": {"outer_size": F.count("*")},
        "inner": {"inner_size": F.count("*")},
    }
    aggregated_df = distribute.with_nested_group_aggregates(
        df, "id", levels, hot_rows=100
    )
    assert get_physical_plan(aggregated_df).count("Exchange hashpartitioning") == 3

    outer_sizes, inner_sizes = map(Counter, zip(*keys.values(), strict=True))
    assert to_sorted_tuples(aggregated_df) == [
        (n, outer, inner, outer_sizes[outer], inner_sizes[inner])
        for n, (outer, inner) in keys.items()
    ]


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 10**6, 100)
    filtered_df = distribute.apply_bloom_filter(df, "id", keys_df)
    assert (
        filtered_df.filter("id % 100 = 0").count() == 2000 > 0.99 * filtered_df.count()
    )
    assert (
        filtered_df.count()
        + distribute.apply_bloom_filter(df, "id", keys_df, "left_anti").count()
        == 200_000
    )


def test_large_cross_join_is_spread_across_tasks(spark, with_settings):
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        axes = (
            spark.range(size).toDF(name).distinct()
            for name, size in (("row", 1500), ("column", 1999))
        )
        rows_per_task = [
            count
            for _, count in to_sorted_tuples(
                distribute.cross_join_axes(*axes).groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_task) == 1500 * 1999 > 4 * max(rows_per_task)


def test_first_row_per_key_also_applies_group_limit_before_shuffle(spark):
    first_rows_df = distribute.get_first_row_per_key(
        spark.range(100).withColumn("key", col("id") % 3), "key", desc("id")
    )
    assert to_sorted_tuples(first_rows_df) == [(97, 1), (98, 2), (99, 0)]
    assert get_physical_plan(first_rows_df).count("WindowGroupLimit") >= 2


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = (
        spark.range(1000)
        .withColumn("group", (col("id") % 7 > 0).cast("int"))
        .repartition(5)
    )
    assert to_sorted_tuples(
        distribute.with_row_number(df, "n", [desc("id")]), "n", "id"
    ) == [(n + 1, 999 - n) for n in range(1000)]

    by_group = to_sorted_tuples(
        distribute.with_row_number(df, "n", ["id"], within=["group"]),
        "group",
        "n",
        "id",
    )
    members = {
        group: [n for n in range(1000) if (n % 7 > 0) == group] for group in (0, 1)
    }
    assert by_group == [
        (group, row_number, n)
        for group in members
        for row_number, n in enumerate(members[group], start=1)
    ]


def test_cross_join_returns_each_combination_once(spark):
    names_df = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    joined_df = distribute.cross_join_axes(names_df, spark.range(40))
    assert to_sorted_tuples(joined_df) == [
        (name, n) for name in ("a", "b", None) for n in range(40)
    ]


def test_only_small_tables_are_broadcast_or_repartitioned(spark):
    def is_broadcast(df):
        return "BroadcastHashJoin" in get_physical_plan(spark.range(10).join(df, "id"))

    small_df = spark.range(10, numPartitions=1)
    huge_df = spark.range(10**12)
    assert is_broadcast(distribute.broadcast_if_small(small_df))
    assert is_broadcast(distribute.broadcast_if_measured_small(small_df.distinct()))
    assert not is_broadcast(distribute.broadcast_if_small(huge_df))
    assert not is_broadcast(
        distribute.broadcast_if_measured_small(
            small_df.withColumn("wide", repeat(lit("x"), 2**20))
        )
    )
    assert (
        distribute.spread(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert distribute.spread(huge_df) is huge_df


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        distribute.run_concurrently(
            spark, fine=spark.range(3).count, broken=lambda: 1 / 0
        )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(3000), 3000)
    edges = [*pairwise(nodes[:700]), *((nodes[700], leaf) for leaf in nodes[701:1700])]
    edges += [tuple(rng.choices(nodes[1700:], k=2)) for _ in range(700)] + edges[:50]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_chunk=50
    )
    assert to_sorted_tuples(components_df) == sorted(
        pair
        for pair in brute_force.components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_connected_components_order_string_nodes_by_code_point(spark):
    edges = [("b", "é"), ("é", "Z"), ("🙂", "\N{FULLWIDTH TILDE}"), ("x", "x")]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert to_sorted_tuples(components_df) == [
        ("b", "Z"),
        ("é", "Z"),
        ("🙂", "\N{FULLWIDTH TILDE}"),
    ]
