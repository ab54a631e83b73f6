"""Test BPE merge replay against tiktoken, which applies merges one word at a time."""

import hashlib
import random
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken

from jobloom.llm import bpe, queries
from jobloom.llm.bpe_words import split_words
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import read_input_rows, to_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


def build_reference_encoder(ranks):
    rank_by_token = {token: rank for rank, token in enumerate(ranks.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=rank_by_token,
        special_tokens={},
    ).encode_ordinary


def assert_round_trip(spark, ranks, texts):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    actual = to_sorted_tuples(
        bpe.decode(bpe.encode(documents_df, ranks), ranks),
        "doc_id",
        "token_ids",
        "decoded",
    )
    reference_encode = build_reference_encoder(ranks)
    assert actual == [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_token_digests_match_tiktoken_on_test_dataset(spark, data_dir, ranks):
    reference_encode = build_reference_encoder(ranks)
    expected = []
    for row in read_input_rows(data_dir, "documents"):
        token_ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert to_sorted_tuples(queries.token_digests(spark, data_dir)) == sorted(expected)


def test_round_trips_edge_case_and_very_long_texts(spark, ranks):
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in ranks.tokens.to_pylist()]
    texts = [
        None,
        "",
        "",
        "<|endoftext|>",
        "it's  \n\t x \x1c\x85\x00",
        "ការងារ 会计 🙂‍↔️",
        "a" * 30_001,
        " " * 5000 + "x",
    ]
    texts += [
        "".join(rng.choices("acgt", k=30_000)),
        "".join(rng.choices(tokens, k=400_000)),
    ]
    assert_round_trip(
        spark,
        ranks,
        texts
        + ["".join(rng.choices(tokens, k=8)).replace(" ", "") for _ in range(2000)],
    )


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"(\w)+|\W"])
def test_split_words_matches_regex_on_all_short_texts(pattern):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srel \n1é!", repeat=length)
    ]
    texts += ["we've I'm he'd don't IT'S", "a\x1c\x1d b\xa0c\u3000 ", ""]
    words, offsets = split_words(pa.array(texts), pattern)
    words, find_matches = (
        words.cast(pa.string()).to_pylist(),
        regex.compile(pattern).finditer,
    )
    expected = [[match[0] for match in find_matches(text)] for text in texts]
    assert [words[start:end] for start, end in pairwise(offsets)] == expected


def test_character_classes_match_tiktoken_for_all_code_points(spark):
    # In this vocabulary, "a", "1" and "!" merge with any following byte unless pre-tokenization separates them.
    merges = [bytes(pair) for pair in product(b"a1!", range(256))]
    ranks = bpe.Ranks.of(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(merges)}
    )
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (chars[start : start + 4096] for start in range(0, len(chars), 4096))
    assert_round_trip(
        spark, ranks, [separator.join(chunk) for chunk in chunks for separator in "a1"]
    )
    assert_round_trip(spark, ranks, [f"!{char}" for char in chars if char.isspace()])


@pytest.mark.parametrize("texts", [[None], ["", ""], ["'"], [" "]])
def test_round_trips_null_empty_and_single_character_texts(spark, ranks, texts):
    assert_round_trip(spark, ranks, texts)


@pytest.mark.parametrize("seed", range(3))
def test_round_trips_when_merges_enable_lower_rank_merges(spark, seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    ranks = bpe.Ranks.of(
        BYTE_RANKS
        | {token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 40))}
    )
    assert_round_trip(
        spark,
        ranks,
        ["".join(rng.choices("ab", [3, 1], k=rng.randint(1, 40))) for _ in range(3000)],
    )


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = spark.createDataFrame(
        enumerate([[104, 105], [], None, [104, None], [-1], [256], [999]]),
        "n int, token_ids array<int>",
    )
    decoded_df = bpe.decode(token_ids_df, bpe.Ranks.of(BYTE_RANKS | {b"hi": 257}))
    assert [decoded for _, decoded in to_sorted_tuples(decoded_df, "n", "decoded")] == [
        b"hi",
        b"",
        *[None] * 5,
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Ranks.of({b"a": 0})


def test_encode_runs_in_one_pass_without_shuffle(spark, ranks):
    plan = get_physical_plan(
        bpe.encode(create_documents_df(spark, ["a"]), ranks, round_trip=True)
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert bpe.encode(create_documents_df(spark, []), ranks).isEmpty()
