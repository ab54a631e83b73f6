import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from jobloom.llm.batches import iter_slice_bounds
from jobloom.llm.words import hash_shingles, compute_rolling_hashes, hash_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(st.sampled_from("aA \t\né\x00\N{NO-BREAK SPACE}"), max_size=40),
    max_size=8,
)


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles_per_text = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in tokenized_texts
    ]
    hashes, counts = hash_shingles(*hash_words(pa.array(texts, pa.string())), width)
    assert counts.tolist() == [len(shingles) for shingles in shingles_per_text]
    pairs = set(
        zip(
            (shingle for shingles in shingles_per_text for shingle in shingles),
            hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_rolling_hash_is_independent_of_window_position():
    word_hashes = np.array([5, 6, 7, 1, 5, 6, 7, 6, 5], np.uint64)
    hashes = compute_rolling_hashes(word_hashes, 3).tolist()
    assert hashes[0] == hashes[4]
    assert len(set(hashes)) == len(hashes) - 1
    assert not compute_rolling_hashes(word_hashes, 10).size


def test_slices_respect_limits_and_isolate_oversized_text():
    texts = pa.array(["aa", None, "bb", "c" * 50, "d", "", "", ""])
    assert list(iter_slice_bounds(texts, max_bytes=4, max_rows=3)) == [
        (0, 3),
        (3, 1),
        (4, 3),
        (7, 1),
    ]
