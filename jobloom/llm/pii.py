"""PII detection and redaction in Spark SQL, without a shuffle.

Permissive patterns generate overlapping candidate spans. Those that pass strict format validation are always kept.
Gradient-boosted trees score the others by format and context, and a span is kept if its calibrated probability
reaches the threshold for its kind.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    exp,
    explode,
    greatest,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from jobloom.llm.boosting import Tree, fit_trees, predict_log_odds, log_odds_column
from jobloom.llm.expressions import (
    between,
    to_code_points,
    nested_literal,
    let,
    prefix_scan,
)
from jobloom.llm.fitting import Calibration, fit_calibration
from jobloom.llm.frames import text_or_empty, unique_column_name
from jobloom.llm.pii_candidates import (
    KINDS,
    features,
    is_base_candidate,
    is_validated_candidate,
    generate_candidates,
)

# Assumed cost of a missed span, relative to one unnecessary redaction.
FALSE_NEGATIVE_COST = 2


@dataclass(frozen=True)
class PiiModel:
    """A fitted model: the boosted trees, their probability calibration, and the redaction threshold for each kind."""

    forest: list[Tree]
    calibration: Calibration
    thresholds: Mapping[str, float]

    def probability(self, candidate: Column) -> Column:
        log_odds = let(
            features(candidate), lambda inputs: log_odds_column(self.forest, inputs)
        )
        return 1 / (
            1
            + exp(
                -float(self.calibration.weights[0]) * log_odds - self.calibration.bias
            )
        )


def fit_pii_model(
    examples: DataFrame,
    max_candidates: int = 20_000,
    num_trees: int = 40,
    depth: int = 4,
) -> PiiModel:
    """Train a model on rows of `text` and ground-truth `spans` (kind, start, end); null `spans` is treated as empty.

    At most `max_candidates` candidates are sampled by hash. A candidate is positive if a ground-truth span has the
    same kind and bounds. Three quarters train the trees, and the rest are held out to fit the calibration and the
    thresholds. With fewer than eight candidates, the model detects only the spans that pass strict validation.
    """

    def matches_candidate(span: Column) -> Column:
        field_matches = [
            span[name] == col("proposal")[name] for name in ("kind", "start", "end")
        ]
        return field_matches[0] & field_matches[1] & field_matches[2]

    rows = (
        examples.select(text_or_empty().alias("text"), "spans")
        .select("spans", explode(generate_candidates(col("text"))).alias("proposal"))
        .filter(~is_base_candidate(col("proposal")))
        .select(
            xxhash64("proposal").alias("order"),
            "proposal.kind",
            coalesce(exists("spans", matches_candidate), lit(False)).alias("right"),
            features(col("proposal")),
        )
        .orderBy("order", "right")
        .limit(max_candidates)
        .collect()
    )
    if len(rows) < 8:
        return PiiModel([], Calibration(np.zeros(1), 0.0), dict.fromkeys(KINDS, 1.0))

    _, kinds, labels, inputs = map(np.array, zip(*rows, strict=True))
    is_holdout = np.arange(len(rows)) % 4 == 0
    forest = fit_trees(inputs[~is_holdout], labels[~is_holdout], num_trees, depth)
    log_odds = predict_log_odds(forest, inputs)[:, None]
    calibration = fit_calibration(log_odds[is_holdout], labels[is_holdout])
    probabilities = calibration.probability(log_odds)
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask])
        for kind in KINDS
        for mask in [is_holdout & (kinds == kind)]
    }
    return PiiModel(forest, calibration, thresholds)


def find_pii(
    documents: DataFrame, model: PiiModel, column: str = "pii_spans"
) -> DataFrame:
    """Add the PII spans found in each full `text`, sorted by start and then by the order of `KINDS`.

    A span has kind, start and end (0-based code points, end exclusive), score, and `base`, which is true if it passed
    strict format validation. Base spans are always kept, even if they overlap; any other span is dropped if a kept
    span contains it. A null or empty text has no spans, and duplicate rows are preserved.
    """
    text_col, filtered_col = (
        unique_column_name(documents, name) for name in ("_text", "_kept")
    )
    thresholds = nested_literal(dict(model.thresholds), "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        # Strict format validation is conclusive, so base candidates score exactly 0 or 1.
        score = when(
            is_base_candidate(candidate),
            is_validated_candidate(candidate).cast("double"),
        ).otherwise(model.probability(candidate))
        span_fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return struct(
            *span_fields,
            score.alias("score"),
            is_base_candidate(candidate).alias("base"),
        )

    scored_spans = transform(generate_candidates(col(text_col)), score_candidate)
    return (
        documents.withColumn(text_col, text_or_empty())
        .withColumn(
            filtered_col,
            F.filter(
                scored_spans, lambda span: span["score"] >= thresholds[span["kind"]]
            ),
        )
        .withColumn(column, _drop_covered_spans(col(filtered_col)))
        .drop(text_col, filtered_col)
    )


def redact(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder. The schema is unchanged, as is any text without spans, including null.
    """
    spans_col = unique_column_name(documents, "_spans")
    spans = col(spans_col)

    def replace_spans(code_points: Column, running_max_end: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= running_max_end[i],
                concat(
                    between(code_points, running_max_end[i], span["start"]), placeholder
                ),
            )

        suffix = between(
            code_points,
            element_at(running_max_end, -1),
            shiftright(length(code_points), 2),
        )
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    bindings = struct(
        to_code_points(text_or_empty()).alias("points"),
        prefix_scan(spans["end"], greatest).alias("reached"),
    )
    redacted = let(
        bindings, lambda bound: replace_spans(bound["points"], bound["reached"])
    )
    text = when(size(spans) > 0, redacted).otherwise(col("text"))
    return (
        find_pii(documents, model, spans_col).withColumn("text", text).drop(spans_col)
    )


def _select_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the lowest holdout error cost, breaking ties towards the Bayes-optimal threshold."""

    def cost(threshold: float) -> tuple[int, float]:
        error_cost = (
            FALSE_NEGATIVE_COST * (labels & (probabilities < threshold)).sum()
            + (~labels & (probabilities >= threshold)).sum()
        )
        return error_cost, abs(threshold - 1 / (1 + FALSE_NEGATIVE_COST))

    return min((step / 20 for step in range(4, 17)), key=cost)


def _drop_covered_spans(spans: Column) -> Column:
    def filter_uncovered(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda running_max_end: F.filter(
                sorted_spans,
                lambda span, i: span["base"] | (span["end"] > running_max_end[i]),
            ),
        )

    retained_spans = let(
        _sort_spans_by(
            spans, lambda span: [span["start"], -span["end"], -span["score"]]
        ),
        filter_uncovered,
    )
    return _sort_spans_by(
        retained_spans,
        lambda span: [span["start"], array_position(lit(list(KINDS)), span["kind"])],
    )


def _sort_spans_by(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return struct(
            *(key.alias(f"key{i}") for i, key in enumerate(key_func(span))),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_keys))["span"]
