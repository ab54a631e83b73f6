import pytest
from pyspark.sql.functions import col, when

from jobloom.llm import frames
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "sieve_rows"), [(0, 0), (0, 1000), (1000, 1000)]
)
def test_join_narrow_table_matches_regular_join_for_each_strategy(
    spark, monkeypatch, how, broadcast_rows, sieve_rows
):
    monkeypatch.setattr(frames, "SIEVE_ROWS", sieve_rows)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    left_df = spark.range(300).selectExpr(
        "'own' AS _other_key", "int(nullif(id % 100, 7)) AS key", "id AS _word"
    )
    narrow_df = spark.range(0, 200, 7).selectExpr("id AS key", "-id AS value")
    joined_df = frames.join_narrow_table(left_df, narrow_df, "key", how)
    assert joined_df.columns[:3] == left_df.columns
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(narrow_df, "key", how), *joined_df.columns
    )


def test_stratified_sample_is_partition_independent_and_covers_every_class(spark):
    df = spark.range(50_000).withColumn(
        "label", when(col("id") < 3, "rare").when(col("id") > 9, "common")
    )
    sample = to_sorted_tuples(
        frames.sample_per_class(df, "label", "id", 20), "label", "sample_rank", "id"
    )
    assert [row[:2] for row in sample] == [("common", n) for n in range(1, 21)] + [
        ("rare", n) for n in (1, 2, 3)
    ]
    with_duplicates_df = df.union(df.filter("id < 3")).repartition(5)
    assert (
        to_sorted_tuples(
            frames.sample_per_class(with_duplicates_df, "label", "id", 20),
            "label",
            "sample_rank",
            "id",
        )
        == sample
    )
