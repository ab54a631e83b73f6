"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The standard pattern only looks a few characters ahead, so its boundaries are computed for all texts at once from
character classes. The classes come from Arrow and agree with tiktoken's; the `regex` package follows a later
Unicode version and classifies thousands more code points as letters.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jobloom.llm.batches import sizes_to_offsets, flatten_text_bytes

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The suffixes that this pattern matches together with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats the four information separators as whitespace, but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split_words(
    texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of `pattern` as a flat binary array, and the offsets that delimit each text's matches."""
    if pattern != SPLIT_PATTERN:
        find_matches = regex.compile(pattern).finditer
        words = [
            pa.array([match[0] for match in find_matches(text)], pa.binary())
            for text in texts.to_pylist()
        ]
        return pa.concat_arrays(words), sizes_to_offsets(
            np.array([len(text_words) for text_words in words])
        )

    data, text_offsets = flatten_text_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    boundaries = np.append(data & 0xC0 != 0x80, True)
    boundaries[boundaries.copy()] = _find_word_boundaries(
        code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    )
    word_offsets = np.flatnonzero(boundaries).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(word_offsets) - 1, buffers
    ), word_offsets.searchsorted(text_offsets)


def _find_word_boundaries(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return whether `SPLIT_PATTERN` splits before each code point of the concatenated texts, and after the last."""
    char_classes = _classify_code_points(code_points)
    is_whitespace = char_classes == _WHITE
    text_boundaries = np.zeros(len(code_points) + 1, bool)
    text_boundaries[text_offsets] = True

    # A word is a run of one class. The last whitespace before a word is split off, and joins the word if it is a space.
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~text_boundaries[1:-1]
    )
    boundaries = text_boundaries.copy()
    boundaries[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )
    boundaries[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(boundaries[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~text_boundaries[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        boundaries[positions + 1], boundaries[positions + 1 + len(suffix)] = False, True
    return boundaries


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, classifying each distinct value only once."""
    class_lookup = np.zeros(sys.maxunicode + 1, np.int8)
    class_lookup[code_points] = 1
    distinct = np.flatnonzero(class_lookup)
    characters = pa.array(map(chr, distinct.tolist()), pa.string())
    masks = [
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    class_lookup[distinct] = np.select(masks, [_LETTER, _NUMBER, _WHITE], _OTHER)
    class_lookup[_SEPARATORS] = _OTHER
    return class_lookup[code_points]
