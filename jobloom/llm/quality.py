"""Compression-based text quality classification.

One zstandard dictionary is trained on high-quality text and one on low-quality text. A text compresses better with
the dictionary of the class it resembles, and the size difference per byte is calibrated into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from jobloom.llm.batches import slice_batches, sliced_udf, flatten_text_bytes
from jobloom.llm.fitting import Calibration, fit_calibration
from jobloom.llm.frames import sample_excerpt, sample_per_class, text_or_empty
from jobloom.storage import materialize

QUALITY_THRESHOLD = 0.3

# Compress in fixed-size windows. Otherwise, back-references within a long text would outweigh the dictionary.
WINDOW_BYTES = 512
FRAME_BYTES = 9
COMPRESSION_LEVEL = 1

# Smooth each text's sizes with a prior of this many bytes of typical good text, as short texts carry little signal.
PRIOR_BYTES = 100

EXCERPT_CHARS = 2048
NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries (bad, good), prior sizes from typical good text, and the probability calibration."""

    dictionaries: Sequence[bytes]
    ordinary_sizes: np.ndarray
    calibration: Calibration

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _compute_compression_features(
            _compute_compressed_sizes(texts, self.dictionaries), self.ordinary_sizes
        )
        return pa.array(self.calibration.probability(features))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 1500,
    dictionary_bytes: int = 16 * 1024,
) -> QualityModel:
    """Fit a quality model on `documents` (doc_id, text) and `labels` (doc_id, quality: 1 for good, 0 for bad).

    At most `examples_per_class` documents are sampled per label, and the dictionaries are trained on an excerpt of
    each. For calibration, executors compress each full text with out-of-fold dictionaries, and the classes are
    reweighted to their original proportions.

    Null or invalid labels and labels without a matching document are ignored; duplicate labels count once. If either
    class is missing, the model scores every text as the smoothed fraction of good labels, or 0.5 with no labels.
    """
    valid_labels_df = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels_df = materialize(valid_labels_df)
    class_counts = np.array(
        valid_labels_df.agg(
            *(count_if(col("quality") == label) for label in (0, 1))
        ).first()
    )
    if not class_counts.all():
        odds = (class_counts[1] + 1) / (class_counts[0] + 1)
        return QualityModel(
            (b"", b""), np.ones(3), Calibration(np.zeros(2), float(np.log(odds)))
        )

    sampled_labels_df = sample_per_class(
        valid_labels_df, "quality", "doc_id", examples_per_class
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    examples_df = materialize(
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("quality", "sample_rank")
        .agg(F.min("text").alias("text"))
    )
    excerpts = sorted(
        examples_df.select(
            "quality",
            "sample_rank",
            sample_excerpt(col("text"), "sample_rank", EXCERPT_CHARS),
        ).collect()
    )
    # Keep each dictionary much smaller than its training data to avoid overfitting.
    min_class_chars = min(
        sum(len(text) for quality, _, text in excerpts if quality == label)
        for label in (0, 1)
    )
    dictionary_size = min(max(min_class_chars // 10, 512), dictionary_bytes)

    def train_dictionaries(held_out_fold: int | None) -> list[bytes]:
        train_excerpts = [
            (quality, text)
            for quality, rank, text in excerpts
            if rank % NUM_FOLDS != held_out_fold
        ]
        return [
            _train_dictionary(
                [text for quality, text in train_excerpts if quality == label],
                dictionary_size,
            )
            for label in (0, 1)
        ]

    is_good, sizes = _compute_out_of_fold_sizes(
        examples_df, [train_dictionaries(fold) for fold in range(NUM_FOLDS)]
    )
    prior_sizes = PRIOR_BYTES * np.median(
        (sizes[is_good] + 1) / (sizes[is_good, 2:] + 1), axis=0
    )
    sample_weights = np.where(
        is_good, class_counts[1] / is_good.sum(), class_counts[0] / (~is_good).sum()
    )
    return QualityModel(
        train_dictionaries(None),
        prior_sizes,
        fit_calibration(
            _compute_compression_features(sizes, prior_sizes), is_good, sample_weights
        ),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and `predicted`: 1 if score >= `threshold`, else 0.

    Requires no shuffle. Null or empty texts fall back to the prior and score like typical good text. Identical
    texts get identical scores, and duplicate rows are preserved.
    """
    scored_df = documents.withColumn(
        "score", sliced_udf(model.scores, "double")(text_or_empty())
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_high_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, without adding columns."""
    return documents.filter(
        sliced_udf(model.scores, "double")(text_or_empty()) >= threshold
    )


def _train_dictionary(texts: list[str], size: int) -> bytes:
    encoded = [text.encode() for text in texts]
    samples = [
        text[start : start + 256]
        for text in encoded
        for start in range(0, len(text), 256)
    ]
    try:
        return zstandard.train_dictionary(
            size, samples, k=32, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw text as the dictionary.
        return b"".join(samples)[:size]


def _compute_out_of_fold_sizes(
    examples_df: DataFrame, dictionaries_by_fold: list[list[bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the good examples, and each example's `_compute_compressed_sizes` with out-of-fold dictionaries."""

    def compute_batch_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for fold, dictionaries in enumerate(dictionaries_by_fold):
                fold_batch = batch.filter(
                    batch["sample_rank"].to_numpy() % NUM_FOLDS == fold
                )
                sizes = _compute_compressed_sizes(fold_batch["text"], dictionaries).T
                yield pa.record_batch(
                    [fold_batch["quality"], *map(pa.array, sizes)],
                    ["quality", "bad", "good", "plain"],
                )

    rows = np.array(
        sorted(
            examples_df.mapInArrow(
                compute_batch_sizes, "quality int, bad long, good long, plain long"
            ).collect()
        )
    )
    return rows[:, 0] == 1, rows[:, 1:]


def _compute_compressed_sizes(
    texts: pa.Array, dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return each text's size in bytes with the bad dictionary, with the good dictionary, and uncompressed."""
    data, offsets = flatten_text_bytes(texts)
    raw_bytes = data.tobytes()
    bounds = offsets.tolist()
    windows_by_text = [
        [
            raw_bytes[offset : min(offset + WINDOW_BYTES, end)]
            for offset in range(start, end, WINDOW_BYTES)
        ]
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]
    compressed_sizes = []
    for dictionary in dictionaries:
        compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        compressed_sizes.append(
            [
                sum(map(len, map(compress, windows))) - FRAME_BYTES * len(windows)
                for windows in windows_by_text
            ]
        )
    return np.array([*compressed_sizes, np.diff(offsets)], np.int64).T


def _compute_compression_features(
    sizes: np.ndarray, prior_sizes: np.ndarray
) -> np.ndarray:
    """Return the compressed size difference and the smaller compressed size, both per uncompressed byte.

    The second feature disambiguates near-zero differences: repetitive text compresses well with either dictionary.
    """
    bad_size, good_size, raw_size = (sizes + prior_sizes).T
    return np.column_stack(
        [(bad_size - good_size) / raw_size, np.minimum(bad_size, good_size) / raw_size]
    )
