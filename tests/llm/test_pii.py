"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from jobloom.llm import boosting, pii, queries
from jobloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    assert_jvm_only_plan,
    create_documents_df,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import to_dicts, read_input_rows, to_sorted_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts).repartition(4),
        "_spans",
        "_text",
        "inputs",
        "pii_spans",
    )
    result_df = pii.redact(documents_df, model)
    assert result_df.columns == documents_df.columns
    return [text for _, text in to_sorted_tuples(result_df, "doc_id", "text")]


def test_base_spans_match_regex_baseline(spark, model):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2",
        ".255",
        "256",
        "000",
        "4111 1111",
        "1111-1111",
        "+",
        "+49 (30) ",
        "9" * 11,
    ]
    fragments += [" ", "-", "🙂", "é", "\n", "x", "0"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(4000)),
    ]
    rows = to_dicts(
        pii.find_pii(create_documents_df(spark, texts).repartition(4), model)
    )
    assert {kind for text in texts for kind, *_ in find_baseline_spans(text)} == set(
        PII_FORMATS
    )
    for row in rows:
        assert spans_to_tuples(
            span for span in row["pii_spans"] if span["base"]
        ) == find_baseline_spans(row["text"]), row["text"]


def test_detects_baseline_spans_in_stored_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(data_dir, "documents")
    }
    for row in to_dicts(queries.personal_data(spark, data_dir)):
        text = texts.pop(row["doc_id"])
        expected_spans = [
            ":".join(map(str, span)) for span in find_baseline_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_FORMATS] == [
            sum(kind in span for span in expected_spans) for kind in PII_FORMATS
        ]
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9]{2}|@", text) or expected_spans or not row["spans"]
    assert not texts


def test_precision_and_recall_on_held_out_spans(spark, model):
    rows = to_dicts(
        pii.find_pii(generate_synthetic_examples(spark, 1500, seed=1), model)
    )
    true_spans, predicted_spans = (
        {
            (n, *span)
            for n, row in enumerate(rows)
            for span in spans_to_tuples(row[column])
        }
        for column in ("spans", "pii_spans")
    )
    assert len(true_spans & predicted_spans) >= 0.93 * max(
        len(true_spans), len(predicted_spans)
    )


def test_context_disambiguates_identical_formats(spark, model):
    cases = {
        "Phone: 2025550143 please": "Phone: [PHONE] please",
        "Invoice 2025550143 is due": "Invoice 2025550143 is due",
        "she was born on 1984-03-12": "she was born on [BIRTHDATE]",
        "it rained on 1984-03-12 at 12:30:45": "it rained on 1984-03-12 at 12:30:45",
        "🙂 jo [at] post [dot] org or jo@post.org": "🙂 [EMAIL] or [EMAIL]",
        "\N{BYTE ORDER MARK}+1 (826) 555-4081 190.137.223.204.": "\N{BYTE ORDER MARK}[PHONE] [IP].",
        "+4111 1111 1111 1111@post.org": "+[CARD]",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "Licensed under Version 2.0, 1999-2004.": "Licensed under Version 2.0, 1999-2004.",
        "": "",
        None: None,
    }
    assert redact_texts(spark, model, list(cases) * 2) == list(cases.values()) * 2


def test_handles_long_character_runs_and_many_spans(spark, model):
    long_runs = [
        "a" * 500_000 + "@",
        "7" * 500_000,
        "1 " * 250_000,
        "+1" + "(" * 500_000,
    ]
    actual = redact_texts(
        spark, model, [*long_runs, "x@y" + ".z" * 250_000, "é 10.0.0.1 " * 30_000]
    )
    assert actual == [*long_runs, "[EMAIL]", "é [IP] " * 30_000]


def test_redacts_only_base_spans_without_training_examples(spark):
    untrained_model = pii.fit_pii_model(generate_synthetic_examples(spark, 10).limit(0))
    assert redact_texts(spark, untrained_model, ["Phone: 2025550143 a@b.c"]) == [
        "Phone: 2025550143 [EMAIL]"
    ]
    assert redact_texts(spark, untrained_model, []) == []


def test_redaction_runs_in_jvm_without_shuffle(spark, small_dir, model):
    redacted_df = pii.redact(queries.read_table(spark, small_dir, "documents"), model)
    assert_jvm_only_plan(redacted_df)
    assert "Exchange" not in get_physical_plan(redacted_df)


def test_boosted_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(400, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    ensemble = boosting.fit_trees(features, labels, trees=15, depth=3)
    assert ((boosting.predict_log_odds(ensemble, features) > 0) == labels).all()
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), "n int, inputs array<int>"
    )
    scored_df = features_df.select(
        "n", boosting.log_odds_column(ensemble, features_df["inputs"]).alias("score")
    )
    sql_scores = [score for _, score in to_sorted_tuples(scored_df)]
    assert sql_scores == pytest.approx(boosting.predict_log_odds(ensemble, features))
