"""URL filtering in Spark SQL: curated rules first, then logistic regression on hashed character n-grams."""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from jobloom.llm.expressions import nested_literal
from jobloom.llm.fitting import Adam, sigmoid
from jobloom.llm.frames import sample_per_class, text_or_empty

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 2**16

# The summed weights of a host or path are divided by sqrt(max(n-gram count, TYPICAL_NGRAM_COUNT)). A word therefore
# contributes equally in any URL of typical length, and noise does not accumulate in very long URLs.
TYPICAL_NGRAM_COUNT = 150


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` (lower-case) or its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket. A positive logit favours blocking."""

    weights: Sequence[float]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = nested_literal(self.weights, "array<double>")

        def score_buckets(buckets: Column) -> Column:
            weight_sum = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return weight_sum / sqrt(
                greatest(F.size(buckets), lit(TYPICAL_NGRAM_COUNT))
            )

        bucket_arrays = _hash_ngrams(host, path)
        return 1 / (
            1
            + exp(
                -aggregate(
                    bucket_arrays,
                    lit(self.bias),
                    lambda acc, buckets: acc + score_buckets(buckets),
                )
            )
        )


def fit_url_model(
    labelled_df: DataFrame, examples_per_class: int = 10_000, l1_penalty: float = 2e-5
) -> UrlModel:
    """Fit a URL model on at most `examples_per_class` distinct rows per label of `labelled_df` (url, blocked).

    The n-grams are hashed in Spark with the same expression used for scoring. `l1_penalty` suppresses the weights of
    rare n-grams. Rows with a null label are ignored. With no training rows, the model blocks nothing.
    """
    examples_df = labelled_df.select(
        text_or_empty("url").alias("url"), col("blocked").cast("boolean")
    )
    sample_df = sample_per_class(examples_df, "blocked", "url", examples_per_class)
    rows = sorted(
        sample_df.select(
            "blocked", _hash_ngrams(*extract_host_and_path(col("url")))
        ).collect()
    )
    weights = np.zeros(NUM_BUCKETS)
    bias = np.array([-1.0])
    if rows:
        labels = np.array([blocked for blocked, _ in rows])
        bucket_arrays = [part for _, url_parts in rows for part in url_parts]
        sizes = np.array([len(part) for part in bucket_arrays])
        buckets = np.concatenate(bucket_arrays)
        row_ids = np.repeat(np.arange(len(bucket_arrays)) // 2, sizes)
        feature_values = np.repeat(
            np.maximum(sizes, TYPICAL_NGRAM_COUNT) ** -0.5, sizes
        )
        optimiser = Adam({"weights": weights, "bias": bias})
        num_steps = 200
        for step in range(num_steps):
            errors = (
                sigmoid(np.bincount(row_ids, weights[buckets] * feature_values) + bias)
                - labels
            ) / len(rows)
            gradient = np.bincount(
                buckets, errors[row_ids] * feature_values, NUM_BUCKETS
            ) + l1_penalty * np.sign(weights)
            optimiser.step(
                {"weights": gradient, "bias": errors.sum(keepdims=True)},
                1 - step / num_steps,
            )
    return UrlModel(weights.round(1).tolist(), float(bias[0]))


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, the model's `block_score`, and the `verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the URL is blocked when
    its score is at least `threshold`. A null URL, or one without `://`, is scored with an empty host and path. This
    is a single projection: it requires no shuffle and preserves duplicate rows.
    """
    host, path = col("host"), col("path")

    def matches_rule(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return host_matches & path.startswith(rule["path"])

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    rules_array = nested_literal(
        [asdict(rule) for rule in sorted_rules],
        "array<struct<host string, path string, verdict string>>",
    )
    matched_rule = get(F.filter(rules_array, matches_rule), 0)
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        df.withColumns(
            dict(
                zip(
                    ("host", "path"),
                    extract_host_and_path(text_or_empty("url")),
                    strict=True,
                )
            )
        )
        .withColumn("block_score", model.block_probability(host, path))
        .withColumns(
            {
                "rule": concat(matched_rule["host"], matched_rule["path"]),
                "verdict": coalesce(matched_rule["verdict"], model_verdict),
            }
        )
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lower-cased host (from the first `://` to `/`, `?` or `#`) and the path (up to `?` or `#`)."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct n-gram buckets of the host and path as separate arrays, so a long path cannot dilute the host."""

    def hash_part(characters: Column, part_index: Column) -> Column:
        def hash_ngrams_at(_: Column, position: Column) -> Column:
            return array(
                *(
                    pmod(
                        F.hash(part_index, F.slice(characters, position + 1, size)),
                        NUM_BUCKETS,
                    )
                    for size in NGRAM_SIZES
                )
            )

        return array_distinct(flatten(transform(characters, hash_ngrams_at)))

    character_arrays = (
        split(concat(lit("^"), lower(part), lit("$")), "") for part in (host, path)
    )
    return transform(array(*character_arrays), hash_part)
