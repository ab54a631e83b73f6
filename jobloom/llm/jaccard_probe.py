"""Probe phase of the exact Jaccard join: one-deletion neighbourhoods, cost-based allocation and verification.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Each set
allocates 0, 1 or 2 probe units to each segment. The first unit finds sets with an identical subset in that segment, and
the second finds those that differ by one shingle. A set missed by every probe differs by at least the number of units
allocated, so allocating one more than the maximum match distance finds all matches, and the cheapest units can be used.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from jobloom.distribute import get_num_partitions
from jobloom.llm.batches import slice_batches
from jobloom.llm.frames import broadcast_if_few_rows, join_narrow_table
from jobloom.llm.segments import (
    BandAssignments,
    JaccardSimilarity,
    compute_intersection_sizes,
    compute_signatures,
)
from jobloom.storage import materialize

# Approximate size limits for each side of a tile; whichever is reached first applies.
TILE_DOCUMENTS = 500
TILE_SHINGLES = 400_000

_LINK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "other_id", "intersection_size", "union_size"], pa.int64())
)
_ENTRY_SCHEMA = (
    "doc_id long, label long, weight double, band int, min_equal long, spare long, segment int, deleted boolean, "
    "signature long"
)


def probe_links(
    texts: DataFrame, clusters: DataFrame, similarity: JaccardSimilarity, spanning: bool
) -> DataFrame:
    """Return similar pairs of documents in different clusters as doc_id, other_id, intersection_size and union_size.

    `clusters` (doc_id, n_shingles, label, class_size) must be materialized and selects which `texts` are joined. With
    `spanning`, only enough links are returned to preserve cluster connectivity. The result may contain duplicates.
    """
    # Posting lists with the same largest cluster (their hub) are searched together; the hash fraction breaks ties.
    weight = col("class_size") + pmod(xxhash64("label"), lit(2**20)) / 2**20
    members = clusters.select("doc_id", "label", weight.alias("weight"))
    members = materialize(
        members.join(_find_cross_class_bands(texts, members, similarity), "doc_id")
    )
    texts = materialize(join_narrow_table(texts, members, "doc_id"))
    index = _index(texts, similarity, with_deletions=True)
    postings = materialize(
        join_narrow_table(
            index.drop("weight", "min_equal"),
            materialize(_find_cross_class_postings(index)),
            "signature",
        )
    )

    probes = materialize(_select_cheapest_probes(postings))
    probe_keys = broadcast_if_few_rows(
        materialize(probes.select("signature", "deleted").distinct())
    )
    matched_postings = postings.join(probe_keys, ["signature", "deleted"], "left_semi")
    tiles = _assign_tiles(probes, matched_postings, clusters).join(
        texts.select("doc_id", "text"), "doc_id"
    )
    tile_keys = ["hub", "by_hub_class", "row_block", "column_block"]
    return (
        tiles.repartition(get_num_partitions(texts.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _verify_tile(tile, similarity, spanning),
            ", ".join(f"{name} long" for name in _LINK_SCHEMA.names),
        )
    )


def _index(
    texts: DataFrame, similarity: JaccardSimilarity, with_deletions: bool
) -> DataFrame:
    """Build signature index entries for labelled, weighted texts, limited to bands `low_band` through `high_band`."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=2**19):
            shingle_sets = similarity.sets(batch["text"])
            assignments = similarity.placements(shingle_sets.sizes)
            low_band, high_band = (
                batch[name].to_numpy()[assignments.owner]
                for name in ("low_band", "high_band")
            )
            assignments = BandAssignments(
                *(
                    values[
                        (low_band <= assignments.band) & (assignments.band <= high_band)
                    ]
                    for values in assignments
                )
            )
            signatures = compute_signatures(shingle_sets, assignments, with_deletions)
            row_indices = assignments.owner[signatures.placement]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices)
                        for name in ("doc_id", "label", "weight")
                    },
                    "band": assignments.band.astype(np.int32)[signatures.placement],
                    "min_equal": assignments.min_equal[signatures.placement],
                    "spare": (2 * assignments.segments - assignments.max_distance - 1)[
                        signatures.placement
                    ],
                    "segment": signatures.segment.astype(np.int32),
                    "deleted": signatures.deleted,
                    "signature": signatures.value.view(np.int64),
                }
            )

    return texts.mapInArrow(generate_entries, _ENTRY_SCHEMA)


def _find_cross_class_bands(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the range of bands in which each document shares enough subsets with other clusters to allow a match."""
    full_band_range = {"low_band": lit(0), "high_band": lit(2**30)}
    subset_index = _index(
        join_narrow_table(texts, members, "doc_id").withColumns(full_band_range),
        similarity,
        with_deletions=False,
    )
    cross_cluster_signatures = (
        subset_index.groupBy("signature")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_narrow_table(
            subset_index,
            materialize(cross_cluster_signatures),
            "signature",
            "left_semi",
        )
        .groupBy("doc_id", "band", "min_equal")
        .count()
        .filter("count >= min_equal")
        .groupBy("doc_id")
        .agg(F.min("band").alias("low_band"), F.max("band").alias("high_band"))
    )


def _find_cross_class_postings(index: DataFrame) -> DataFrame:
    """Return the subset and deletion posting list lengths for each signature that can link two clusters."""
    is_subset = ~col("deleted")
    return (
        index.groupBy("signature")
        .agg(
            count_if(is_subset).alias("subsets"),
            count_if("deleted").alias("deletions"),
            _unique_label_or_null(is_subset).alias("subsets_class"),
            _unique_label_or_null(~is_subset).alias("deletions_class"),
            _unique_label_or_null(lit(True)).alias("only_class"),
            max_by("label", "weight").alias("hub"),
        )
        .filter((col("subsets") > 0) & isnull("only_class"))
        .drop("only_class")
    )


def _unique_label_or_null(condition: Column) -> Column:
    label = when(condition, col("label"))
    return when(F.min(label) == F.max(label), F.min(label))


def _select_cheapest_probes(postings: DataFrame) -> DataFrame:
    """Return the posting lists (signature, deleted, hub) each document probes after dropping its costliest spare units.

    A unit's cost is the total length of its posting lists; lists entirely within the document's own cluster cost zero.
    A segment's second unit depends on its first, so it is dropped no later than the first.
    """

    def build_probe(unit: Column, list_type: str) -> Column:
        cost = when(equal_null(f"{list_type}_class", "label"), 0).otherwise(
            col(list_type)
        )
        list_key = struct(
            "signature", lit(list_type == "deletions").alias("deleted"), "hub"
        )
        return struct(unit.alias("unit"), cost.alias("cost"), list_key.alias("list"))

    is_deletion = col("deleted")
    probes = array(
        build_probe(when(is_deletion, 2).otherwise(1), "subsets"),
        build_probe(when(~is_deletion, 2), "deletions"),
    )
    band_window = Window.partitionBy("doc_id", "band")
    segment_window = Window.partitionBy("doc_id", "band", "segment").orderBy("unit")
    unit_costs = (
        postings.select("doc_id", "band", "spare", "segment", inline(probes))
        .filter(isnotnull("unit") & (col("cost") > 0))
        .repartition("doc_id")
        .groupBy("doc_id", "band", "spare", "segment", "unit")
        .agg(F.sum("cost").alias("cost"), collect_list("list").alias("lists"))
        .withColumns(
            {
                "cost": F.max("cost").over(segment_window),
                "next": lead("unit", 1, 3).over(segment_window),
            }
        )
    )
    # Dropping a first unit also drops the second, even when the second has zero cost and therefore no row.
    num_dropped_units = F.sum(col("next") - col("unit")).over(
        band_window.orderBy(desc("cost"), "segment", desc("unit"))
    )
    return (
        unit_costs.withColumn("forfeited", num_dropped_units)
        .filter("forfeited > spare")
        .select("doc_id", inline("lists"))
    )


def _assign_tiles(
    probes: DataFrame, matched_postings: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Partition the probe-side and index-side documents of each hub's posting lists into tiles of bounded size.

    Probes from the hub's own cluster are paired only with other clusters, which avoids self-joining a large cluster.
    """
    probe_docs = probes.select("hub", "doc_id", lit(True).alias("reads"))
    hub_docs = (
        probe_docs.union(matched_postings.select("hub", "doc_id", lit(False)))
        .distinct()
        .join(clusters, "doc_id")
    )
    is_probe = col("reads")
    in_hub_cluster = col("label") == col("hub")
    grid_keys = (
        when(is_probe, array(in_hub_cluster))
        .when(in_hub_cluster, lit([False]))
        .otherwise(lit([False, True]))
    )
    tile_fraction = least(
        greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS)), lit(1)
    )
    hub_docs = materialize(
        hub_docs.select(
            "hub",
            "doc_id",
            "label",
            "reads",
            tile_fraction.alias("load"),
            explode(grid_keys).alias("by_hub_class"),
        )
    )
    grid_sizes = hub_docs.groupBy("hub", "by_hub_class").agg(
        ceil(F.sum(when(is_probe, col("load")))).alias("rows"),
        ceil(F.sum(when(~is_probe, col("load")))).alias("columns"),
    )

    def explode_block_ids(count_col: str, is_partition_axis: Column) -> Column:
        hashed_block = array(pmod(xxhash64("doc_id"), count_col))
        return explode(
            when(is_partition_axis, hashed_block).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        hub_docs.join(
            broadcast_if_few_rows(materialize(grid_sizes.dropna())),
            ["hub", "by_hub_class"],
        )
        .withColumn("row_block", explode_block_ids("rows", is_probe))
        .withColumn("column_block", explode_block_ids("columns", ~is_probe))
        .drop("load", "rows", "columns")
    )


def _verify_tile(
    tile: pa.Table, similarity: JaccardSimilarity, spanning: bool
) -> pa.Table:
    """Compare a tile's probe and index sides by shingle hash overlap, then verify each match on the actual words."""
    probe_docs = tile.filter(pc.field("reads"))
    index_docs = tile.filter(~pc.field("reads"))
    probe_sets, index_sets = (
        similarity.sets(side["text"].combine_chunks())
        for side in (probe_docs, index_docs)
    )
    is_candidate = similarity.holds(
        compute_intersection_sizes(probe_sets, index_sets),
        probe_sets.sizes[:, None],
        index_sets.sizes,
    )
    probe_labels, index_labels = (
        side["label"].to_numpy().copy() for side in (probe_docs, index_docs)
    )

    links = []
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        for column in np.flatnonzero(
            is_candidate[row] & (index_labels != probe_labels[row])
        ):
            label = probe_labels[row]
            other_label = index_labels[column]
            if label == other_label:
                continue
            intersection_size, *set_sizes = similarity.overlap(
                probe_docs["text"][row].as_py(), index_docs["text"][column].as_py()
            )
            if similarity.holds(intersection_size, *set_sizes):
                pair = sorted(
                    [
                        probe_docs["doc_id"][row].as_py(),
                        index_docs["doc_id"][column].as_py(),
                    ]
                )
                links.append(
                    (*pair, intersection_size, sum(set_sizes) - intersection_size)
                )
                if spanning:
                    probe_labels[probe_labels == other_label] = index_labels[
                        index_labels == other_label
                    ] = label
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, len(_LINK_SCHEMA)).T), _LINK_SCHEMA
    )
