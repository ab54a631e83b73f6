"""Exact Jaccard similarity self-join on word shingles, using partition-based (pigeonhole) filtering.

1. Documents with identical shingle sets are deduplicated, with the minimum id as their representative.
2. `jaccard_screen` indexes the segment subsets of every representative and filters out those that cannot match.
3. `jaccard_probe` adds the one-deletion neighbourhoods of the remaining candidates, probes the cheapest posting lists
   for each, and verifies the resulting pairs.

When computing connected components, each document is first verified against its few most likely matches. This
clusters a group of near-duplicates in time linear in its size, and step 3 then indexes only the documents that still
share enough subsets with another cluster.

Documents are keyed by a non-null integer `doc_id`. Rows with the same id count as one document, using the text with
the largest hash. Null text is treated as empty. Texts are never truncated.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from jobloom.distribute import get_first_row_per_key, spread
from jobloom.llm.batches import slice_batches
from jobloom.llm.frames import (
    broadcast_if_few_rows,
    join_narrow_table,
    text_or_empty,
    unique_column_name,
)
from jobloom.llm.jaccard_probe import probe_links
from jobloom.llm.jaccard_screen import find_candidates, compute_required_matches
from jobloom.llm.segments import JaccardSimilarity
from jobloom.operators.components import connected_components
from jobloom.storage import materialize

NEAR_DUPLICATE_SIMILARITY = JaccardSimilarity(words=5, percent=80)


class SimilarityJoinResult(NamedTuple):
    """`links` has doc_id < other_id, intersection_size and union_size for every similar pair of representatives.
    `members` has doc_id, n_shingles and representative_id for every document."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame, similarity: JaccardSimilarity = NEAR_DUPLICATE_SIMILARITY
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct shingle sets in `documents` (doc_id, text).

    Documents with identical sets are not expanded into pairs.
    """
    shingle_sets, candidates, texts = _screen_documents(documents, similarity)
    singleton_clusters = candidates.select(
        "doc_id", "n_shingles", col("doc_id").alias("label"), lit(1).alias("class_size")
    )
    links = probe_links(
        texts, singleton_clusters, similarity, spanning=False
    ).distinct()
    return SimilarityJoinResult(
        links, shingle_sets.select("doc_id", "n_shingles", "representative_id")
    )


def find_similarity_components(
    documents: DataFrame, similarity: JaccardSimilarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return each document's doc_id, n_shingles, component_id (the minimum id in its component) and n_rows."""
    shingle_sets, candidates, texts = _screen_documents(documents, similarity)
    initial_components = connected_components(
        materialize(_verify_likely_links(candidates, texts, similarity))
    )
    initial_components = materialize(
        initial_components.toDF("representative_id", "label")
    )

    unresolved_candidates = (
        candidates.filter("open")
        .join(initial_components, col("doc_id") == col("representative_id"), "left")
        .select("doc_id", "n_shingles", coalesce("label", "doc_id").alias("label"))
    )
    cluster_sizes = materialize(
        unresolved_candidates.groupBy("label").agg(count("*").alias("class_size"))
    )
    clusters = materialize(
        unresolved_candidates.join(broadcast_if_few_rows(cluster_sizes), "label")
    )
    labels = clusters.select("doc_id", "label")
    cross_cluster_links = (
        probe_links(texts, clusters, similarity, spanning=True)
        .join(labels, "doc_id")
        .join(labels.toDF("other_id", "other_label"), "other_id")
        .select("label", "other_label")
    )
    merged_components = materialize(
        connected_components(materialize(cross_cluster_links)).toDF(
            "label", "component_id"
        )
    )
    return (
        shingle_sets.join(
            broadcast_if_few_rows(initial_components), "representative_id", "left"
        )
        .withColumn("label", coalesce("label", "representative_id"))
        .join(broadcast_if_few_rows(merged_components), "label", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "label").alias("component_id"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep one unmodified row for the minimum doc_id of each component. Rows with a null id or no words are kept."""
    components = find_similarity_components(documents, similarity).withColumn(
        "stays", col("doc_id") == col("component_id")
    )
    affected_ids = materialize(
        components.filter("NOT stays OR n_rows > 1").select("doc_id", "stays")
    )
    unaffected_rows = join_narrow_table(documents, affected_ids, "doc_id", "left_anti")
    if (repeated_ids := affected_ids.filter("stays")).isEmpty():
        return unaffected_rows
    row_col = unique_column_name(documents, "_row")
    rows_by_id = join_narrow_table(
        documents, repeated_ids, "doc_id", "left_semi"
    ).groupBy("doc_id")
    return unaffected_rows.union(
        rows_by_id.agg(
            max_by(struct("*"), xxhash64(text_or_empty())).alias(row_col)
        ).select(f"{row_col}.*")
    )


def _screen_documents(
    documents: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-document shingle set metadata, the candidate representatives and their texts, all materialized."""
    rows = spread(
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .filter(isnotnull("doc_id"))
        .withColumn("text_hash", xxhash64("text"))
    )
    shingle_sets = materialize(_with_representatives(rows, similarity))
    representatives = shingle_sets.filter("doc_id = representative_id")

    # Join only duplicate sets and repeated ids to the texts, so a corpus with few of them avoids a shuffle.
    is_duplicate = col("doc_id") != col("representative_id")
    duplicates = shingle_sets.filter(is_duplicate | (col("n_rows") > 1)).select(
        "doc_id", is_duplicate.alias("is_copy"), col("text_hash").alias("chosen_hash")
    )
    distinct_texts = (
        join_narrow_table(rows, duplicates, "doc_id", "left")
        .filter("is_copy IS NULL OR NOT is_copy AND text_hash = chosen_hash")
        .select("doc_id", "text")
    )
    candidates = find_candidates(distinct_texts, representatives, similarity)
    candidates = materialize(
        candidates.join(
            representatives.select("doc_id", "text_hash", "n_shingles"), "doc_id"
        )
    )
    texts = join_narrow_table(
        rows,
        candidates.select("doc_id", "text_hash"),
        ["doc_id", "text_hash"],
        "left_semi",
    )
    if not shingle_sets.filter("n_rows > 1").isEmpty():
        texts = get_first_row_per_key(texts, "doc_id", "text_hash")
    return shingle_sets, candidates, materialize(texts.select("doc_id", "text"))


def _with_representatives(rows: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def compute_set_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            columns = map(
                pa.array,
                (
                    shingle_sets.sizes,
                    *compute_required_matches(shingle_sets, similarity),
                    *shingle_sets.digests(),
                ),
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], *columns], ["doc_id", *fields]
            )

    fields = [
        "text_hash",
        "n_shingles",
        "needed_even",
        "needed_odd",
        "digest",
        "digest_rest",
    ]
    shingle_sets = materialize(
        rows.mapInArrow(
            compute_set_metadata,
            ", ".join(f"{name} long" for name in ["doc_id", *fields]),
        )
        .groupBy("doc_id")
        .agg(F.max(struct(*fields)).alias("chosen"), count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )
    duplicate_groups = (
        shingle_sets.filter("n_shingles > 0")
        .groupBy("digest", "digest_rest")
        .agg(F.min("doc_id").alias("least"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return shingle_sets.join(
        broadcast_if_few_rows(materialize(duplicate_groups)),
        ["digest", "digest_rest"],
        "left",
    ).select(
        "doc_id",
        *fields[:-2],
        "n_rows",
        coalesce("least", "doc_id").alias("representative_id"),
    )


def _verify_likely_links(
    candidates: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            overlaps = map(
                similarity.overlap,
                batch["text"].to_pylist(),
                batch["other_text"].to_pylist(),
            )
            yield batch.select(["doc_id", "other_id"]).filter(
                [similarity.holds(*overlap) for overlap in overlaps]
            )

    return (
        candidates.select("doc_id", explode("likely").alias("other_id"))
        .select(
            greatest("doc_id", "other_id").alias("doc_id"),
            least("doc_id", "other_id").alias("other_id"),
        )
        .distinct()
        .join(texts, "doc_id")
        .join(texts.toDF("other_id", "other_text"), "other_id")
        .mapInArrow(verify_pairs, "doc_id long, other_id long")
    )
