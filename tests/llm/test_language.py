import random
import statistics
import string
import zlib
from dataclasses import replace

import numpy as np
import pytest

from jobloom.llm import language, queries
from tests.llm.support import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_dicts, read_input_rows, to_sorted_tuples

# Synthetic Latin-script languages, each with its own syllables, plus one in Khmer script.
SYLLABLES_BY_LANGUAGE = {
    f"l{n}": [
        "".join(random.Random(100 * n + k).choices(string.ascii_lowercase, k=2))
        for k in range(15)
    ]
    for n in range(11)
} | {"km": list("កខគឃងចឆជ")}


def fit(spark, rows):
    return language.fit_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 40, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(40)
    ]
    return fit(
        spark, [*rows, rows[0], (None, "text"), ("digits", "123"), ("none", None)]
    )


def predictions(spark, model, texts):
    predictions_df = language.identify_language(
        add_conflicting_columns(create_documents_df(spark, texts), "score", "_fields"),
        model,
    )
    return [
        row[1:]
        for row in to_sorted_tuples(
            predictions_df, "doc_id", "lang_pred", "score", "ambiguous"
        )
    ]


def test_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(data_dir, "documents")
    }
    rows = to_dicts(queries.document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        statistics.mean(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        >= 0.98
    )


def test_error_correcting_codes_tolerate_inverted_classifiers(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    inverted_classifiers = model.classifiers * np.where(
        np.arange(model.classifiers.shape[1]) < 3, -1, 1
    ).astype(np.float32)
    for model_variant in (model, replace(model, classifiers=inverted_classifiers)):
        assert [lang for lang, *_ in predictions(spark, model_variant, texts)] == list(
            SYLLABLES_BY_LANGUAGE
        )


def test_flags_mixed_languages_as_ambiguous_and_scores_full_text(spark, model):
    rng = random.Random(3)
    mixed_texts = [
        f"{generate_text(rng, n, SYLLABLES_BY_LANGUAGE['l0'])} {generate_text(rng, 100 - n, SYLLABLES_BY_LANGUAGE['l1'])}"
        for n in range(0, 101, 2)
    ]
    long_text = f"{generate_text(rng, 2000, SYLLABLES_BY_LANGUAGE['l0'])} {generate_text(rng, 300_000, SYLLABLES_BY_LANGUAGE['l5'])}"
    *mixed_predictions, (long_text_lang, _, _) = predictions(
        spark, model, [*mixed_texts, long_text]
    )
    assert (mixed_predictions[0][::2], mixed_predictions[-1][::2], long_text_lang) == (
        ("l1", False),
        ("l0", False),
        "l5",
    )
    assert any(ambiguous for *_, ambiguous in mixed_predictions)


def test_handles_non_alphabetic_text_and_models_with_fewer_than_two_languages(
    spark, model
):
    assert predictions(spark, model, [None, "", "12 !? 🙂"]) == [("und", 0, False)] * 3
    assert predictions(spark, model, []) == []
    assert predictions(spark, fit(spark, []), ["text"]) == [("und", 0, False)]
    assert predictions(spark, fit(spark, [("en", "a")]), ["text", "1"]) == [
        ("en", 1, False),
        ("und", 0, False),
    ]


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 16)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = language.design_codewords(count, np.random.default_rng(0))
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= distance
