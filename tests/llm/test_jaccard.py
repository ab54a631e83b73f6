"""Test the Jaccard similarity join against a brute-force all-pairs comparison on synthetic texts."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from jobloom.llm import jaccard, jaccard_probe, queries
from jobloom.llm.segments import ShingleSets, JaccardSimilarity, compute_signatures
from tests import brute_force
from tests.llm.support import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples


def shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left_set and 100 * min(
            len(left_set), len(right_set)
        ) >= threshold_percent * max(len(left_set), len(right_set)):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= threshold_percent * (
                union_size := len(left_set) + len(right_set) - intersection_size
            ):
                yield left_id, right_id, intersection_size, union_size


def expected_clusters(texts, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    component_ids = brute_force.components(
        list(shingle_sets),
        [
            pair[:2]
            for pair in brute_force_similar_pairs(shingle_sets, similarity.percent)
        ],
    )
    return sorted(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Generate texts of varied lengths with edited variants on both sides of any threshold. Many share boilerplate."""
    rng = random.Random(5)
    boilerplate = generate_text(rng, 60)
    texts = [None, "", " \n", "A b", "a  B", "É", "é", "x " * 50, "x " * 4, "x"]
    for _ in range(45):
        variants = [
            generate_text(rng, rng.choice([3, 8, 20, 45, 120, 400]))
            + f" {boilerplate}" * (rng.random() < 0.4)
        ]
        for _ in range(rng.choice([1, 1, 2, 6, 40])):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 1 + len(variants[0]) // 180),
                )
            )
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(4, 85), JaccardSimilarity(5, 80), JaccardSimilarity(1, 50)],
    ids=str,
)
def test_clusters_match_brute_force(spark, families, similarity):
    clusters_df = jaccard.find_similarity_components(
        create_documents_df(spark, families), similarity
    )
    assert to_sorted_tuples(clusters_df.drop("n_rows")) == expected_clusters(
        dict(enumerate(families)), similarity
    )


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(4, 85), JaccardSimilarity(2, 70), JaccardSimilarity(3, 100)],
    ids=str,
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, families, similarity, monkeypatch
):
    monkeypatch.setattr("jobloom.llm.jaccard_probe.TILE_DOCUMENTS", 8)
    monkeypatch.setattr("jobloom.llm.frames.BROADCAST_ROWS", 0)
    shingle_sets = [shingles(text, similarity.words) for text in families]
    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, families), similarity
    )
    assert to_sorted_tuples(members_df, "doc_id", "representative_id") == list(
        enumerate(representative_ids)
    )
    assert to_sorted_tuples(pairs_df) == sorted(
        brute_force_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in representative_ids},
            similarity.percent,
        )
    )


def test_clusters_match_duckdb_on_test_dataset(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.NEAR_DUPLICATE_CLASSES_SQL))
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_pigeonhole_bound_holds_at_threshold_for_all_set_sizes(percent):
    similarity = JaccardSimilarity(1, percent)
    rng = np.random.default_rng(1)
    for size in range(1, 400):
        superset = rng.integers(2**64, size=size * 100 // percent, dtype=np.uint64)
        shingle_sets = ShingleSets(
            np.append(np.sort(superset[:size]), np.sort(superset)),
            np.array([size, len(superset)]),
        )
        placements = similarity.placements(shingle_sets.sizes)
        signatures = compute_signatures(shingle_sets, placements, with_deletions=False)
        shared_band_indices = np.flatnonzero(
            placements.band == placements.band[placements.owner == 0].max()
        )
        shared_signatures = np.intersect1d(
            *(
                signatures.value[signatures.placement == index]
                for index in shared_band_indices
            )
        )
        assert (
            len(shared_signatures)
            >= placements.min_equal[shared_band_indices].max()
            > 0
        )
        assert len(superset) - size <= placements.max_distance[shared_band_indices[1]]


def test_clusters_large_near_duplicate_group_without_enumerating_pairs(
    spark, monkeypatch
):
    rng = random.Random(6)
    indexed_counts = {}
    original_index = jaccard_probe._index

    def counting_index(texts, similarity, with_deletions):
        indexed_counts[with_deletions] = texts.count()
        return original_index(texts, similarity, with_deletions)

    monkeypatch.setattr(jaccard_probe, "_index", counting_index)
    base_text = generate_text(rng, 300)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(3000)] + [
        generate_text(rng, rng.randint(100, 900)) for _ in range(1000)
    ]
    clusters_df = jaccard.find_similarity_components(create_documents_df(spark, texts))
    assert to_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (n, 0 if n < 3000 else n) for n in range(4000)
    ]
    assert indexed_counts[False] <= 3000
    assert indexed_counts[True] == 0


def test_task_retries_do_not_change_clusters(spark, families):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up executor loss")

    documents_df = create_documents_df(spark, families).coalesce(2)
    clusters_df = jaccard.find_similarity_components(
        documents_df.mapInArrow(fail_at_end_of_first_attempt, documents_df.schema)
    )
    assert to_sorted_tuples(clusters_df.drop("n_rows")) == expected_clusters(
        dict(enumerate(families)), jaccard.NEAR_DUPLICATE_SIMILARITY
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 300_000)
    short_text = generate_text(rng, 30)
    rows = [
        (-3, long_text),
        (8, f"{long_text} more"),
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (4, None),
        (5, ""),
        (None, short_text),
    ]
    ids, texts = zip(*rows, strict=True)
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts, ids),
        "stays",
        "label",
        "component_id",
        "_row",
        "a.b",
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "stays") == [
        (doc_id, "own") for doc_id in (-3, 1, 4, 5, None)
    ]


def test_handles_duplicate_ids_empty_input_and_invalid_threshold(spark):
    clusters_df = jaccard.find_similarity_components(
        create_documents_df(spark, ["a b", "c d"], [1, 1])
    )
    assert to_sorted_tuples(clusters_df) == [(1, 1, 1, 2)]
    assert jaccard.drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
    assert not JaccardSimilarity().sets(pa.array([None, " "])).hashes.size
    with pytest.raises(ValueError, match="percentage"):
        JaccardSimilarity(percent=0)
