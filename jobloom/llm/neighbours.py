"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard of the vectors.

The index is a DataFrame with one row of flat arrays per shard, so it can be written and read like any table.
Queries run in blocks against every shard, and the per-shard results are merged.

A vector is excluded, both as a query and as a neighbour, if it or its id is null, if it is empty or all zeros, or if
it has a null or non-finite component. Only vectors of the same dimension are compared. Other columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from jobloom.distribute import get_num_partitions
from jobloom.llm.batches import sizes_to_offsets, sizes_to_run_positions, find_runs
from jobloom.llm.hnsw import Graph, get_batch_size
from jobloom.storage import materialize

MIN_SHARDS = 8
QUERIES_PER_BLOCK = 8192

_INDEX_SCHEMA = (
    "shard long, dimensions int, vectors array<double>, layer_sizes array<int>, neighbours array<int>, "
    "id_offsets array<long>, ids array<long>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 10_000,
    links: int = 20,
    candidates: int = 64,
) -> DataFrame:
    """Build and materialize an index of `embeddings` (vec_id, embedding), in shards of about `shard_rows` rows.

    Rows are hash-partitioned by id, so duplicate vectors spread across shards. Within a shard they share one node.
    """
    num_shards = max(MIN_SHARDS, math.ceil(embeddings.count() / shard_rows))

    def build_shard(table: pa.Table) -> pa.Table:
        unique_vectors, node_idx = np.unique(
            _to_scaled_matrix(table), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        node_idx, ids = np.unique(
            np.column_stack([order.argsort()[node_idx], table["vec_id"].to_numpy()]),
            axis=0,
        ).T
        graph = Graph.build(_l2_normalize(unique_vectors[order]), links, candidates)
        arrays = {
            "vectors": unique_vectors[order].ravel(),
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "id_offsets": sizes_to_offsets(np.bincount(node_idx)),
            "ids": ids,
        }
        list_arrays = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "shard": table["shard"][:1].cast(pa.int64()),
                "dimensions": table["dimensions"][:1],
                **list_arrays,
            }
        )

    sharded_df = _filter_valid_embeddings(embeddings).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    # Hash partitioning on the shard number would cause skew: some tasks would build several graphs and others none.
    by_shard = sharded_df.repartitionById(
        min(num_shards, get_num_partitions(sharded_df.sparkSession)), "shard"
    ).groupBy("shard", "dimensions")
    return materialize(by_shard.applyInArrow(build_shard, _INDEX_SCHEMA))


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 5, beam: int | None = 96
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each row of `queries` (vec_id, embedding), excluding its own id.

    The columns are query_id, rank (1-based), vec_id, and score: the double-precision cosine similarity of the original
    vectors. Ties go to the smaller id, and duplicate ids keep only their best score. A wider `beam` improves recall at
    a higher cost; None replaces the graph search with a brute-force scan, as ground truth for measuring recall.
    """
    queries = materialize(_filter_valid_embeddings(queries))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    group_keys = ["shard", "block", "dimensions"]

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
        return replicated_df.repartition(
            get_num_partitions(df.sparkSession), *group_keys
        ).groupBy(*group_keys)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, k, beam)
            if len(shard) and len(block)
            else _MATCH_SCHEMA.empty_table()
        )

    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    cogrouped = replicate_and_group(index, "block", num_blocks).cogroup(
        replicate_and_group(query_blocks, "shard", num_shards)
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
    )


def recall(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 96) -> float:
    """Return recall@k of the graph search against exact search, or 1 if there are no true neighbours."""
    approximate_df = find_nearest_neighbours(index, queries, k, beam).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    exact_df = find_nearest_neighbours(index, queries, k, None).join(
        approximate_df, ["query_id", "vec_id"], "left"
    )
    return exact_df.agg(coalesce(avg(coalesce("found", lit(0))), lit(1.0))).first()[0]


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    ).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled by a power of two so that cosines are unchanged and squares cannot overflow."""
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    vectors, layer_sizes, neighbours, id_offsets, ids = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "layer_sizes", "neighbours", "id_offsets", "ids")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph(_l2_normalize(vectors), layer_sizes, neighbours)
    norms = _l2_norms(vectors)
    beam_width = max(beam or 0, 2 * k + 2)

    matches = []
    batch_size = get_batch_size(beam_width, vectors.shape[1])
    for batch in (
        block.slice(start, batch_size) for start in range(0, len(block), batch_size)
    ):
        queries = _to_scaled_matrix(batch)
        query_ids = batch["vec_id"].to_numpy()
        nodes = (
            graph.search(_l2_normalize(queries), beam_width)
            if beam
            else (queries @ vectors.T / norms).argsort()[:, -beam_width:]
        )
        query_idx = np.nonzero(nodes >= 0)[0]
        node_idx = nodes[nodes >= 0]
        scores = (vectors[node_idx] * queries[query_idx]).sum(axis=1) / (
            norms[node_idx] * _l2_norms(queries)[query_idx]
        )

        # Only a node's k smallest ids can reach the top k; take one extra in case the query's own id is among them.
        ids_per_node = np.minimum(np.diff(id_offsets)[node_idx], k + 1)
        query_idx = np.repeat(query_idx, ids_per_node)
        scores = np.repeat(scores, ids_per_node)
        neighbour_ids = ids[
            np.repeat(id_offsets[node_idx], ids_per_node)
            + sizes_to_run_positions(ids_per_node)
        ]
        order = np.lexsort((neighbour_ids, -scores, query_idx))
        order = order[neighbour_ids[order] != query_ids[query_idx[order]]]
        top_k = order[sizes_to_run_positions(find_runs(query_idx[order])[1]) < k]
        matches.append(
            pa.table(
                [query_ids[query_idx[top_k]], neighbour_ids[top_k], scores[top_k]],
                _MATCH_SCHEMA,
            )
        )
    return pa.concat_tables(matches)
