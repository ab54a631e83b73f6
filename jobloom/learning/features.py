"""Shared helpers for the machine learning jobs: train/holdout split, tokenization and n-grams."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    right,
    transform,
    when,
)

from jobloom.functions.text import empty_if_null

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"

# A word must contain at least one letter, which excludes posting numbers and amounts.
WORD_PATTERN = r"\p{N}*+\p{L}[\p{L}\p{M}\p{N}]*+"


@dataclass(frozen=True)
class PredictionResult:
    """Predictions for every job, with evaluation metrics on the holdout set."""

    predictions: DataFrame
    scores: dict[str, float | None]


def data_split(is_labelled: Column | None = None) -> Column:
    """Assign each job to train or holdout by the last character of its id, so that the split is stable across runs."""
    split = when(right("job_id", lit(1)).isin("0", "1", "2"), HOLDOUT).otherwise(TRAIN)
    return (
        split if is_labelled is None else when(is_labelled, split).otherwise(UNLABELLED)
    ).alias("data_split")


def in_split(name: str) -> Column:
    """Check whether a row's `data_split` equals `name`."""
    return col("data_split") == name


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, returning an empty array for null."""
    return regexp_extract_all(lower(empty_if_null(text)), lit(WORD_PATTERN), 0)


def word_ngrams(tokens: Column | str, max_n: int) -> Column:
    """Return the distinct n-grams of up to `max_n` words from a projected array column of words."""
    joined_text = concat_ws(" ", lit(""), tokens)
    patterns = (
        rf" (?=([^ ]++(?: [^ ]++){{{extra_words}}}))" for extra_words in range(1, max_n)
    )
    ngrams = (regexp_extract_all(joined_text, lit(pattern), 1) for pattern in patterns)
    return array_distinct(concat(tokens, *ngrams))


def prefix_elements(values: Column, prefix: str) -> Column:
    """Prefix each array element to distinguish it from the same word in another field."""
    return transform(
        values, lambda value: concat(lit(f"{prefix}:"), value.cast("string"))
    )
