"""Language identification with error-correcting output codes.

Each language has a binary codeword, and each bit is predicted by a logistic classifier over hashed byte n-grams. A
text is assigned the language whose codeword best matches the predicted bits, using the loss-weighted decoding of
Escalera, Pujol and Radeva (2008), which tolerates errors in a few classifiers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from jobloom.llm.batches import sliced_udf, to_struct_array, flatten_text_bytes
from jobloom.llm.fitting import Adam, sigmoid
from jobloom.llm.frames import (
    sample_excerpt,
    sample_per_class,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"

NGRAM_BYTES = (1, 2, 3, 4)
HASH_BITS = 13
EXCERPT_CHARS = 1000
TEXT_BATCH_SIZE = 64

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the languages, their -1/+1 codewords, one classifier per bit, and the decoding parameters."""

    languages: Sequence[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray
    sharpness: float = 1.0

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the logistic loss of each text against each language's codeword, weighted by bit reliability."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        return sum(
            np.einsum("tb,lb->tl", loss, self.bit_weights * (self.codewords == bit))
            for bit, loss in ((1, positive_loss), (-1, negative_loss))
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        # Multiply row by row so that floating-point rounding does not depend on the other texts in the batch.
        return np.array(
            [row @ self.classifiers for row in _vectorize_ngrams(texts)], np.float64
        )

    def identify(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        probabilities = _distances_to_probabilities(
            self.distances(self.margins(texts)), self.sharpness
        )
        # Pad with two "undetermined" columns so that every text has a best and a second-best score.
        probabilities = np.pad(
            probabilities * is_identifiable[:, None], ((0, 0), (2, 0))
        )
        second_best, best = np.sort(probabilities)[:, -2:].T
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
                probabilities.argmax(axis=1)
            ),
            score=best,
            ambiguous=is_identifiable & (best - second_best < min_score_gap),
        )


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows of `text` and `lang`, ignoring rows that have no language or contain no letters.

    Excerpts are sampled from at most `examples_per_language` texts per language. If the total exceeds `max_examples`,
    the per-language cap is lowered. The classifiers are trained on snippets of all lengths, from a single word up.
    """
    text = text_or_empty()
    excerpt = sample_excerpt(text, octet_length(text), EXCERPT_CHARS).alias("text")
    excerpts = labelled_df.select(col("lang").cast("string"), excerpt)
    sample = sample_per_class(excerpts, "lang", "text", examples_per_language).filter(
        col("text").rlike(r"\p{L}")
    )
    rows = sample.orderBy("sample_rank", "lang").limit(max_examples).collect()

    languages, targets = np.unique([row.lang for row in rows], return_inverse=True)
    rng = np.random.default_rng(seed)
    codewords = design_codewords(len(languages), rng)
    classifiers = np.zeros((2**HASH_BITS, codewords.shape[1]), np.float32)
    model = LanguageModel(
        languages.tolist(), codewords, classifiers, np.ones(codewords.shape)
    )
    if len(languages) < 2:
        return model

    def sample_batch(row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batch_indices = rng.choice(row_indices, TEXT_BATCH_SIZE)
        return (
            _vectorize_ngrams(
                pa.array(
                    [_sample_snippet(rows[index].text, rng) for index in batch_indices]
                )
            ),
            targets[batch_indices],
        )

    is_holdout = np.array([row.sample_rank % 10 == 0 for row in rows])
    is_holdout[0] = False
    steps = max(200, 5 * len(rows) // TEXT_BATCH_SIZE)
    optimiser = Adam({"classifiers": classifiers})
    for step in range(steps):
        vectors, labels = sample_batch(np.flatnonzero(~is_holdout))
        errors = sigmoid(vectors @ classifiers) - (codewords[labels] > 0)
        optimiser.step(
            {"classifiers": vectors.T @ errors / TEXT_BATCH_SIZE},
            0.2 * (1 - step / steps),
        )

    validation_batches = (
        sample_batch(np.flatnonzero(is_holdout | ~is_holdout.any()))
        for _ in range(steps // 10)
    )
    margins, labels = zip(
        *((vectors @ classifiers, labels) for vectors, labels in validation_batches),
        strict=True,
    )
    return _fit_decoder(model, np.concatenate(margins), np.concatenate(labels))


def identify_language(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add the language of each full `text` as `lang_pred`, its probability as `score`, and an `ambiguous` flag.

    A text is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go to the language that sorts
    first. A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Does not shuffle, and preserves duplicate rows.
    """
    identify_udf = sliced_udf(
        lambda texts: model.identify(texts, min_score_gap),
        "lang_pred string, score double, ambiguous boolean",
        max_rows=TEXT_BATCH_SIZE,
    )
    return with_struct_fields(documents, identify_udf(text_or_empty()))


def design_codewords(num_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Return one -1/+1 codeword per class: an exhaustive code for few classes, else the best of several random codes."""
    if num_classes <= 6:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 2 * ((splits >> np.arange(num_classes)[:, None]) & 1) - 1
    balanced_columns = np.tile(
        np.resize([1, -1], num_classes)[:, None], math.ceil(10 * math.log2(num_classes))
    )
    codes = (rng.permuted(balanced_columns, axis=0) for _ in range(50))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max()
    )


def _fit_decoder(
    model: LanguageModel, margins: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Weight each bit by its per-language accuracy, and select the sharpness that minimises log loss."""
    correct_counts = np.ones(model.codewords.shape)
    np.add.at(correct_counts, labels, margins * model.codewords[labels] > 0)
    model = replace(
        model, bit_weights=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )
    distances = model.distances(margins)

    def log_loss(sharpness: float) -> float:
        return -np.log(
            _distances_to_probabilities(distances, sharpness)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    return replace(model, sharpness=float(min(np.geomspace(0.5, 16, 21), key=log_loss)))


def _distances_to_probabilities(distances: np.ndarray, sharpness: float) -> np.ndarray:
    exp_scores = np.exp(
        sharpness * (distances.min(axis=1, keepdims=True, initial=np.inf) - distances)
    )
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    words = text.split() or [""]
    num_words = int((len(words) + 1) ** rng.random())
    start = rng.integers(len(words) - num_words + 1)
    return " ".join(words[start : start + num_words])


def _vectorize_ngrams(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed n-grams."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    letters = data.tobytes().translate(_LETTERS_ONLY_TABLE)
    counts = np.zeros((len(texts), 2**HASH_BITS), np.float32)
    masks = np.array([256**size - 1 for size in NGRAM_BYTES], np.uint32)[:, None]
    for row, start, end in zip(counts, offsets, offsets[1:], strict=False):
        padded = b" " + letters[start:end] + b"   "
        byte_windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
        for chunk_start in range(0, len(byte_windows), 2**16):
            ngrams = byte_windows[chunk_start : chunk_start + 2**16].copy() & masks
            row += np.bincount(
                ((ngrams * np.uint32(0x9E3779B1)) >> (32 - HASH_BITS)).ravel(),
                minlength=len(row),
            )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
