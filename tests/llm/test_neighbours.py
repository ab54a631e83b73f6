"""Tests for HNSW nearest-neighbour search, using brute-force search as the ground truth."""

import math

import numpy as np
import pyarrow as pa
import pytest

from jobloom.llm import neighbours, queries
from jobloom.llm.hnsw import Graph
from tests.llm.support import add_conflicting_columns
from tests.support import read_input_rows, to_sorted_tuples


def table(spark, rows):
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return add_conflicting_columns(
        spark.createDataFrame(pa.table(columns)), "shard", "score"
    )


def exact_nearest_neighbours(rows, query_stride):
    ids, vectors = map(np.array, zip(*rows, strict=True))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = vectors @ vectors[query_idx]
        for neighbour_idx in [
            idx for idx in np.lexsort((ids, -scores))[:6] if idx != query_idx
        ][:5]:
            yield (ids[query_idx], ids[neighbour_idx]), scores[neighbour_idx]


def test_search_matches_brute_force_on_stored_vectors(spark, data_dir):
    ground_truth = dict(
        exact_nearest_neighbours(
            [
                (row["vec_id"], row["embedding"])
                for row in read_input_rows(data_dir, "embeddings")
            ],
            50,
        )
    )
    rows = to_sorted_tuples(queries.nearest_vectors(spark, data_dir))
    assert [(query_id, vec_id) for query_id, _, vec_id, _ in rows] == sorted(
        ground_truth, key=lambda pair: pair[0]
    )
    assert [rank for _, rank, _, _ in rows] == [1, 2, 3, 4, 5] * (len(rows) // 5)
    assert {
        (query_id, vec_id): score for query_id, _, vec_id, score in rows
    } == pytest.approx(ground_truth, rel=1e-12)


def test_recall_with_multiple_query_blocks_and_persisted_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    rows = list(enumerate(np.random.default_rng(0).normal(size=(16_000, 32))))
    neighbours.build_index(table(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    query_df = table(spark, rows[::100])
    assert sorted(
        vec_id for (ids,) in to_sorted_tuples(index_df.select("ids")) for vec_id in ids
    ) == list(range(16_000))

    ground_truth = dict(exact_nearest_neighbours(rows, 100))
    measured_recall = len(
        ground_truth.keys()
        & to_sorted_tuples(
            neighbours.find_nearest_neighbours(index_df, query_df, beam=24),
            "query_id",
            "vec_id",
        )
    ) / len(ground_truth)
    assert neighbours.recall(index_df, query_df, beam=24) == pytest.approx(
        measured_recall
    )
    assert measured_recall >= 0.9


def test_recall_on_full_shard_with_one_third_near_duplicates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(10_200, 64)).astype(np.float32)
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph.build(vectors[:10_000], links=20, candidates=64)
    query_vectors = vectors[10_000:]
    assert graph.layer_sizes.tolist() == [10_000, 500, 25, 2]
    ground_truth = (query_vectors @ graph.vectors.T).argsort()[:, -5:]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    ground_truth, graph.search(query_vectors, 96), strict=True
                )
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("count", [1, 2, 9, 257, 3000])
def test_clustered_nodes_have_distinct_intra_layer_links_and_are_retrievable(count):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(30, size=count)
    ] + 0.1 * rng.normal(size=(count, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    graph = Graph.build(vectors, links=8, candidates=32)
    for layer in np.split(
        graph.neighbours.reshape(-1, 16), graph.layer_sizes.cumsum()[:-1]
    ):
        for node, slots in enumerate(layer.tolist()):
            linked_nodes = [neighbour for neighbour in slots if neighbour >= 0]
            assert (
                len(set(linked_nodes) - {node})
                == len(linked_nodes)
                >= min(8, len(layer) - 1)
            )
            assert max(slots) < len(layer)
    assert (graph.search(vectors, 32) == np.arange(count)[:, None]).any(
        axis=1
    ).mean() >= 0.99


def test_shards_are_evenly_distributed_across_partitions(spark):
    index_df = neighbours.build_index(
        table(spark, [(n, [1.0, float(n)]) for n in range(200)])
    )
    assert to_sorted_tuples(index_df.selectExpr("spark_partition_id()", "shard")) == [
        (n, n) for n in range(neighbours.MIN_SHARDS)
    ]


def test_breaks_ties_by_lowest_id_among_many_duplicates(spark):
    vectors_df = table(spark, [(n, [1.0, 2.0, float(n % 3)]) for n in range(3000)])
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id IN (3, 2999)"),
        k=3,
    )
    assert to_sorted_tuples(result_df, "query_id", "rank", "vec_id") == [
        (3, 1, 0),
        (3, 2, 6),
        (3, 3, 9),
        (2999, 1, 2),
        (2999, 2, 5),
        (2999, 3, 8),
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_rows = enumerate(
        [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, math.nan],
            [-math.inf, 1.0],
            [1.0, 1.0, 1.0],
        ],
        start=10,
    )
    vectors_df = table(
        spark,
        [
            (1, [1e200, 0.0]),
            (1, [1e200, 0.0]),
            (2, [0.0, 1e-200]),
            (3, [-2.0, 0.0]),
            (None, [1.0, 0.0]),
            *invalid_rows,
        ],
    )
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]
    assert neighbours.find_nearest_neighbours(
        neighbours.build_index(table(spark, [])), vectors_df
    ).isEmpty()
