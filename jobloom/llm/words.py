"""Vectorised 64-bit hashing of words and shingles (word n-grams) over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_positions,
    flatten_text_bytes,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that lower-case ASCII letters and map word delimiters to spaces.
SPLIT_AT_SPACE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Apply Unicode lower-casing and replace non-ASCII whitespace, punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def hash_words(
    texts: pa.Array, translation_table: bytes = SPLIT_AT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and the word count of each text."""
    data, offsets = flatten_text_bytes(texts)
    padded_bytes = (
        b" "
        + np.insert(data, offsets[1:], 32).tobytes().translate(translation_table)
        + b" " * 8
    )
    is_word_byte = np.frombuffer(padded_bytes, np.uint8) != 32
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))
    hashes = (
        mix_hashes(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    if (long_word_ids := np.flatnonzero(lengths > 8)).size:
        tail_chunk_counts = (lengths[long_word_ids] - 1) // 8
        chunk_offsets = 8 * (sizes_to_run_positions(tail_chunk_counts) + 1)
        masks = _BYTE_PREFIX_MASKS[
            np.minimum(
                np.repeat(lengths[long_word_ids], tail_chunk_counts) - chunk_offsets, 8
            )
        ]
        chunk_hashes = mix_hashes(
            uint64_view[
                np.repeat(starts[long_word_ids], tail_chunk_counts) + chunk_offsets
            ]
            & masks
        )
        hashes[long_word_ids] += np.add.reduceat(
            mix_hashes(
                chunk_hashes + chunk_offsets.astype(np.uint64) * _HASH_MULTIPLIER
            ),
            sizes_to_offsets(tail_chunk_counts)[:-1],
        )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def compute_rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Rabin-Karp hash of every sliding window of `width` word hashes. Runtime is independent of `width`."""
    if len(word_hashes) < width:
        return word_hashes[:0]
    inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))
    prefix_sums = np.concatenate(
        [
            word_hashes[:1] * np.uint64(0),
            np.cumsum(word_hashes * np.cumprod(np.full(len(word_hashes), inverse))),
        ]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * np.cumprod(
        np.full(len(word_hashes) - width + 1, _HASH_MULTIPLIER)
    )


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given the output of `hash_words`, return each text's `width`-word shingle hashes and its shingle count.

    A text shorter than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded_hashes = np.insert(
        word_hashes,
        np.repeat(sizes_to_offsets(word_counts)[1:], padded_counts - word_counts),
        0,
    )
    shingle_starts = np.repeat(
        sizes_to_offsets(padded_counts)[:-1], shingle_counts
    ) + sizes_to_run_positions(shingle_counts)
    return (
        mix_hashes(compute_rolling_hashes(padded_hashes, width)[shingle_starts]),
        shingle_counts,
    )
