"""Test greedy string tiling and decontamination against a brute-force search on synthetic texts."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobloom.llm import queries
from jobloom.llm.decontamination import (
    TilingConfig,
    decontaminate,
    find_leaks,
    flag_contaminated,
    greedy_string_tiling,
)
from jobloom.llm.words import mix_hashes
from tests.llm.support import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_input_rows, to_sorted_tuples


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = {}
        for i in reversed(range(len(item))):
            for j in reversed(range(len(text))):
                if item[i] is not None and item[i] == text[j]:
                    match_lengths[i, j] = match_lengths.get((i + 1, j + 1), 0) + 1
        (i, j), length = min(
            match_lengths.items(),
            key=lambda match: (-match[1], match[0]),
            default=((0, 0), 0),
        )
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length] = text[j : j + length] = [None] * length


def create_benchmark_df(spark, texts, ids=None):
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_brute_force(item, text, min_match):
    word_hashes = (
        mix_hashes(np.array(words, np.uint64) + np.uint64(2**40))
        for words in (item, text)
    )
    assert greedy_string_tiling(*word_hashes, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("common_from", [1, 1000])
def test_candidate_filtering_has_no_false_negatives(spark, monkeypatch, common_from):
    monkeypatch.setattr("jobloom.llm.frames.BROADCAST_ROWS", common_from - 1)
    rng = random.Random(2)
    instruction = generate_text(rng, 9).split()
    items = [
        instruction * rng.randint(0, 1) + generate_text(rng, rng.randint(2, 20)).split()
        for _ in range(12)
    ]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        spans = (
            item[(start := rng.randrange(len(item))) : start + rng.randint(2, 12)]
            for _ in range(rng.randint(0, 4))
        )
        texts.append(
            instruction * rng.randint(0, 1)
            + [word for span in spans for word in [*span, "filler"]]
        )
    expected = [
        (doc_id, item_id, covered_words)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 2
        * (
            covered_words := sum(
                length for *_, length in reference_greedy_tiling(item, text, 4)
            )
        )
        >= len(item)
    ]
    input_dfs = (
        create_df(spark, [" ".join(words) for words in word_lists])
        for create_df, word_lists in (
            (create_documents_df, texts),
            (create_benchmark_df, items),
        )
    )
    leaks_df = find_leaks(*input_dfs, TilingConfig(common_seed_documents=common_from))
    assert (
        to_sorted_tuples(leaks_df, "doc_id", "item_id", "covered_words")
        == expected
        != []
    )


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    rng = random.Random(3)
    sentences = [f"é{generate_text(rng, 6)}" for _ in range(5)]
    item = ". ".join(sentences)
    long_text = generate_text(rng, 300_000)
    reordered_item = " — so, ".join(reversed(sentences)).upper()
    rows = [
        (1, reordered_item),
        (1, reordered_item),
        (1, "clean"),
        (2, f"{long_text} {item}"),
        (3, long_text),
        (4, None),
        (5, sentences[0]),
    ]
    ids, texts = zip(*rows, (None, item), strict=True)
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts, ids),
        "coverage",
        "doc_hash",
        "_leak",
        "_leaked_id",
    )
    benchmark_df = add_conflicting_columns(
        create_benchmark_df(
            spark, [item, item, item, None, "", "clean"], [9, 8, 8, 1, None, 2]
        ),
        "doc_id",
    )

    clean = (False, 0, None, None)
    leaked = (True, 2, 8, 1)
    assert to_sorted_tuples(
        flag_contaminated(documents_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
    ) == [
        (doc_id, *expected)
        for doc_id, expected in zip(
            [1, 1, 1, 2, 3, 4, 5, None],
            [clean, *[leaked] * 3, *[clean] * 3, leaked],
            strict=True,
        )
    ]
    clean_df = decontaminate(documents_df, benchmark_df)
    assert (clean_df.columns, to_sorted_tuples(clean_df, "doc_id")) == (
        documents_df.columns,
        [(1,), (3,), (4,), (5,)],
    )


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            create_documents_df(spark, ["a b c d"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, ["a b c d"])
    ).isEmpty()


def test_flags_documents_containing_benchmark_items_in_test_dataset(spark, data_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_input_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_input_rows(data_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        to_sorted_tuples(
            queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
