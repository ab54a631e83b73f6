import random
import statistics
import zlib

import pytest
from pyspark.sql.functions import col, crc32, when

from jobloom.llm import quality, queries
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_dicts, read_input_rows, to_sorted_tuples


def generate_spam(rng, words):
    """Generate synthetic spam text with the given number of words."""
    return " ".join(
        word.upper() + rng.choice(["$$$", "!!!"])
        for word in generate_text(rng, words).split()
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (generate_text if n % 4 else generate_spam)(rng, rng.randint(20, 200))
        for n in range(200)
    ] + [None, ""]
    labels = [(n, int(n % 4 > 0)) for n in range(202)] + [
        (0, 0),
        (999, 1),
        (None, 0),
        (1, None),
        (2, 7),
    ]
    return quality.fit_quality_model(
        add_conflicting_columns(create_documents_df(spark, texts), "quality"),
        create_labels_df(spark, labels),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(data_dir, "labels")
    }
    rows = to_dicts(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1
        for row in rows
    )
    held_out_rows = [
        row | {"true": true_labels[row["doc_id"]]}
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        statistics.mean(row["predicted"] == row["true"] for row in held_out_rows)
        >= 0.95
    )
    assert (
        statistics.mean((row["score"] - row["true"]) ** 2 for row in held_out_rows)
        <= 0.04
    )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = queries.read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(queries.quality_scores(spark, small_dir))


def test_scores_full_text_and_keeps_empty_documents(spark, model):
    rng = random.Random(2)
    clean_text = generate_text(rng, 500)
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} {generate_spam(rng, 300_000)}",
        f"{generate_spam(rng, 500)} {generate_text(rng, 300_000)}",
        None,
        "",
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "score", "predicted"
    )
    scores = to_sorted_tuples(
        quality.score_quality(documents_df, model), "doc_id", "score", "predicted"
    )
    assert [predicted for *_, predicted in scores] == [1, 1, 0, 1, 1, 1]
    assert scores[0][1] == scores[1][1]
    assert to_sorted_tuples(
        quality.filter_high_quality(documents_df, model), "doc_id", "score"
    ) == [(n, "own") for n in (0, 1, 3, 4, 5)]


def test_scoring_evaluates_udf_once_without_shuffle(spark, model):
    plan = get_physical_plan(
        quality.score_quality(create_documents_df(spark, ["a"]), model).filter(
            "predicted = 1"
        )
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert quality.score_quality(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"),
    [
        ([], 0.5),
        ([(0, 1), (1, 1)], 0.75),
        ([(0, 0), (1, 0)], 0.25),
        ([(0, 0), (1, 1)], 0.5),
    ],
)
def test_uninformative_labels_fall_back_to_smoothed_class_prior(spark, marks, score):
    documents_df = create_documents_df(spark, ["", None, "text"])
    scored_df = quality.score_quality(
        documents_df,
        quality.fit_quality_model(documents_df, create_labels_df(spark, marks)),
    )
    assert [
        actual for (actual,) in to_sorted_tuples(scored_df, "score")
    ] == pytest.approx([score] * 3)
