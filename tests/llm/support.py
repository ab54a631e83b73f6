"""Synthetic text generation and DataFrame helpers for the corpus tests."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi ne su ta ri vo pe du an el".split()


def generate_text(rng: random.Random, words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def create_documents_df(spark, texts, ids=None):
    """Create a DataFrame of `doc_id` and `text`. IDs are sequential from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def add_conflicting_columns(df, *column_names):
    """Add a string column for each name, to test for name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in column_names))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_jvm_only_plan(df):
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "Arrow")
    )
