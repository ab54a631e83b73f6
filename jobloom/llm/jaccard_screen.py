"""Corpus-wide prefilter for the Jaccard join: find documents that share enough segment subsets to have a match.

Most documents do not, so by the pigeonhole principle they cannot be similar to any other. Only the remaining ones
need their text shuffled or their one-deletion neighbourhoods indexed. A document falls in at most two adjacent
bands, so band parity (even or odd) is enough to distinguish them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, when

from jobloom.distribute import get_num_partitions
from jobloom.llm.batches import sizes_to_run_positions, find_runs, slice_batches
from jobloom.llm.segments import ShingleSets, JaccardSimilarity, compute_signatures
from jobloom.llm.words import mix_hashes

# Each index bucket holds the signatures of about this many shingles, which one task can sort in roughly 50 MB.
SHINGLES_PER_BUCKET = 1_500_000


def compute_required_matches(
    shingle_sets: ShingleSets, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return how many non-empty subsets each set must share with a similar set, for its even and its odd band."""
    placements = similarity.placements(shingle_sets.sizes)
    signatures = compute_signatures(shingle_sets, placements, with_deletions=False)
    empty_counts = np.bincount(
        signatures.placement[signatures.size == 0], minlength=len(placements.owner)
    )
    required = np.full((2, len(shingle_sets.sizes)), np.iinfo(np.int64).max)
    required[placements.band % 2, placements.owner] = (
        placements.min_equal - empty_counts
    )
    return required


def find_candidates(
    texts: DataFrame, set_stats: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the documents in `texts` (doc_id, text) that may be similar to another document.

    `set_stats` holds their doc_id, n_shingles, and the result of `compute_required_matches` as needed_even and
    needed_odd. In each posting list of the inverted index, every document votes for one other. `likely` lists the
    few documents that received enough of its votes to be a match. `open` is true if it may have further matches.
    """
    total_shingles = set_stats.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        2 * get_num_partitions(texts.sparkSession),
        total_shingles // SHINGLES_PER_BUCKET,
    )
    index = texts.mapInArrow(
        partial(_build_packed_index, similarity=similarity, buckets=buckets),
        "bucket int, keys array<int>, ids array<long>",
    )
    votes = (
        index.groupBy("bucket")
        .applyInArrow(
            _vote_for_partners,
            "doc_id long, other long, odd boolean, lists long, lists_of_two long",
        )
        .groupBy("doc_id", "other", "odd")
        .agg(F.sum("lists").alias("lists"), F.sum("lists_of_two").alias("lists_of_two"))
    )
    is_odd = col("odd")
    is_likely = col("lists") >= when(is_odd, col("needed_odd")).otherwise(
        col("needed_even")
    )
    # A posting list of length two has no third candidate, so verifying that pair resolves it.
    unresolved_votes = col("lists") - when(is_likely, col("lists_of_two")).otherwise(0)
    open_even, open_odd = (
        F.sum(when(in_band, unresolved_votes).otherwise(0)) >= F.min(required_col)
        for in_band, required_col in ((~is_odd, "needed_even"), (is_odd, "needed_odd"))
    )
    return (
        set_stats.join(votes, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_likely, col("other"))).alias("likely"),
            (open_even | open_odd).alias("open"),
        )
        .filter(col("open") | (size("likely") > 0))
    )


def _build_packed_index(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of the non-empty subsets in each batch slice, packed into one row per bucket.

    Within a bucket, a key is 31 signature bits plus one bit for band parity. A hash collision can add a vote but
    never remove one.
    """
    for batch in slice_batches(batches, max_bytes=2 * 2**20):
        shingle_sets = similarity.sets(batch["text"])
        placements = similarity.placements(shingle_sets.sizes)
        signatures = compute_signatures(shingle_sets, placements, with_deletions=False)
        placement_idx = signatures.placement[signatures.size > 0]
        keys = signatures.value[signatures.size > 0] << 1 | (
            placements.band[placement_idx] % 2
        ).astype(np.uint64)
        keys, ids = _salt_hot_signatures(
            keys, batch["doc_id"].to_numpy()[placements.owner[placement_idx]]
        )

        bucket = ((keys >> 32) % buckets).astype(np.int32)
        order = np.lexsort((ids, bucket))
        starts, _ = find_runs(bucket[order])
        offsets = np.append(starts, len(order)).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[order])
            for column in (keys.astype(np.int32), ids)
        )
        yield pa.record_batch(
            [pa.array(bucket[order][starts]), *list_arrays], ["bucket", "keys", "ids"]
        )


def _salt_hot_signatures(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Salt signatures shared by three or more texts in the slice, so that hot keys do not skew a bucket.

    The two smallest ids are also emitted under the unsalted key. They link the slices together and signal to any
    other document with that key that the posting list has more than two entries.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    starts, sizes = find_runs(keys)
    is_hot = np.repeat(sizes > 2, sizes)
    in_first_two = sizes_to_run_positions(sizes) < 2
    salted_keys = (
        mix_hashes(keys[is_hot] + np.repeat(ids[starts], sizes)[is_hot].view(np.uint64))
        << 1
        | keys[is_hot] & 1
    )
    return np.append(keys[in_first_two], salted_keys), np.append(
        ids[in_first_two], ids[is_hot]
    )


def _vote_for_partners(bucket: pa.Table) -> pa.Table:
    """Count votes per document pair: each posting list member votes for the minimum id, which votes for the maximum."""
    keys, ids = (
        bucket[name].combine_chunks().flatten().to_numpy() for name in ("keys", "ids")
    )
    order = keys.argsort()
    starts, sizes = find_runs(keys[order])
    ids = ids[order]
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(ids, starts), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    is_shared = min_ids != max_ids
    key_columns = {
        "doc_id": ids,
        "other": np.where(ids == min_ids, max_ids, min_ids),
        "odd": keys[order] % 2 == 1,
    }
    votes = pa.table(
        key_columns | {"of_two": np.repeat(sizes == 2, sizes).astype(np.int8)}
    ).filter(is_shared)
    totals = votes.group_by(list(key_columns), use_threads=False).aggregate(
        [([], "count_all"), ("of_two", "sum")]
    )
    return totals.rename_columns({"count_all": "lists", "of_two_sum": "lists_of_two"})
