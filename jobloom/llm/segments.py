"""Vectorised operations for the Jaccard join: shingle sets, size bands, segment signatures and intersection sizes.

Within a size band, shingles are hash-partitioned into a fixed number of segments. By the pigeonhole principle, two
sets that differ in d shingles have identical subsets in all but at most d segments. The join relies on this bound.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobloom.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_ids,
    sizes_to_run_positions,
    find_runs,
)
from jobloom.llm.words import mix_hashes, hash_shingles, hash_words

# Using more segments than the pigeonhole minimum lets a set skip the ones it shares with many other sets.
EXTRA_SEGMENT_RATIO = 0.25
BAND_RATIO = 1.4


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into a flat array, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest of each set as two 64-bit halves."""
        offsets = sizes_to_offsets(self.sizes)
        return tuple(
            _sum_slices(values, offsets).view(np.int64)
            for values in (self.hashes, mix_hashes(self.hashes))
        )


class BandAssignments(NamedTuple):
    """One entry per (set, size band) assignment. A pair is compared in the band of its smaller set."""

    owner: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    min_equal: np.ndarray
    max_distance: np.ndarray


class Signatures(NamedTuple):
    """One entry per segment subset of a band assignment, and optionally per single-shingle deletion from a subset."""

    placement: np.ndarray
    segment: np.ndarray
    deleted: np.ndarray
    size: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of `words`-word shingles have a Jaccard index of at least `percent` percent.

    Texts are split on ASCII whitespace, and ASCII letters are lower-cased. A text shorter than the shingle size
    yields a single shingle of all its words. A text with no words yields an empty set and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word or more, and the percentage must be from 1 to 100"
            )

    def holds(
        self,
        intersection_size: np.ndarray | int,
        size: np.ndarray | int,
        other_size: np.ndarray | int,
    ) -> np.ndarray:
        return (intersection_size > 0) & (
            100 * intersection_size
            >= self.percent * (size + other_size - intersection_size)
        )

    def overlap(self, text: str, other_text: str) -> tuple[int, int, int]:
        """Return the intersection size and both set sizes for `holds`, computed from words rather than hashes."""
        shingles = self._shingles(text)
        other_shingles = self._shingles(other_text)
        return len(shingles & other_shingles), len(shingles), len(other_shingles)

    def sets(self, texts: pa.Array) -> ShingleSets:
        hashes, counts = hash_shingles(*hash_words(texts), self.words)
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        distinct_indices, _ = find_runs(hashes, sizes_to_run_ids(counts))
        return ShingleSets(
            hashes[distinct_indices],
            np.diff(distinct_indices.searchsorted(sizes_to_offsets(counts))),
        )

    def placements(self, sizes: np.ndarray) -> BandAssignments:
        """Assign each non-empty set to its size band, and to the band below if a similar set could fall in it.

        `min_equal` is a lower bound on the number of identical segments shared with any similar set. `max_distance`
        is an upper bound on the size of the symmetric difference with a similar set of equal or smaller size.
        """
        upper_bounds = [4]
        while upper_bounds[-1] < sizes.max(initial=0):
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(BAND_RATIO, 100 / self.percent)) + 1
            )
        upper_bounds = np.array(upper_bounds)
        min_band = upper_bounds.searchsorted(-(-sizes * self.percent // 100))
        band_counts = np.where(
            sizes > 0, upper_bounds.searchsorted(sizes) - min_band + 1, 0
        )
        set_ids = sizes_to_run_ids(band_counts)
        band_ids = min_band[set_ids] + sizes_to_run_positions(band_counts)

        distance_percent = 100 - self.percent
        capped_sizes = np.minimum(sizes[set_ids], upper_bounds[band_ids])
        segment_counts = np.ceil(
            (upper_bounds[band_ids] * distance_percent // self.percent + 1)
            * (1 + EXTRA_SEGMENT_RATIO)
        ).astype(np.int64)
        min_equal = segment_counts - capped_sizes * distance_percent // self.percent
        return BandAssignments(
            set_ids,
            band_ids,
            segment_counts,
            min_equal,
            (sizes[set_ids] + capped_sizes) * distance_percent // (100 + self.percent),
        )

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(self.words, len(words)))),
                strict=False
            )
        )


def compute_signatures(
    sets: ShingleSets, assignments: BandAssignments, with_deletions: bool
) -> Signatures:
    """Compute each segment subset's signature from the sum of its hashes, so deleting a shingle is one subtraction."""
    sizes = sets.sizes[assignments.owner]
    hashes = sets.hashes[
        np.repeat(sizes_to_offsets(sets.sizes)[assignments.owner], sizes)
        + sizes_to_run_positions(sizes)
    ]
    shingle_segments = (hashes >> np.uint64(32)) * np.repeat(
        assignments.segments.astype(np.uint64), sizes
    ) >> np.uint64(32)
    subset_ids = np.repeat(
        sizes_to_offsets(assignments.segments)[:-1], sizes
    ) + shingle_segments.astype(np.int64)

    assignment_ids = sizes_to_run_ids(assignments.segments)
    segment_ids = sizes_to_run_positions(assignments.segments)
    subset_sizes = np.bincount(subset_ids, minlength=len(segment_ids))
    hash_sums = _sum_slices(hashes, sizes_to_offsets(subset_sizes)) + mix_hashes(
        (assignments.band[assignment_ids] << 40 | segment_ids + 1).astype(np.uint64)
    )
    subset_signatures = Signatures(
        assignment_ids,
        segment_ids,
        np.zeros(len(hash_sums), bool),
        subset_sizes,
        mix_hashes(hash_sums),
    )
    if not with_deletions:
        return subset_signatures
    deletion_hashes = mix_hashes(hash_sums[subset_ids] - hashes)
    deletion_signatures = Signatures(
        assignment_ids[subset_ids],
        segment_ids[subset_ids],
        np.ones(len(subset_ids), bool),
        subset_sizes[subset_ids] - 1,
        deletion_hashes,
    )
    return Signatures(*map(np.append, subset_signatures, deletion_signatures))


def compute_intersection_sizes(
    left: ShingleSets, right: ShingleSets, chunk_size: int = 2048
) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets, using chunked incidence matrix products."""
    shared_hashes = np.intersect1d(left.hashes, right.hashes)
    sparse_matrices = []
    for sets in (left, right):
        order = sets.hashes.argsort()
        shared_indices = order[np.isin(sets.hashes[order], shared_hashes)]
        sparse_matrices.append(
            (
                sizes_to_run_ids(sets.sizes)[shared_indices],
                shared_hashes.searchsorted(sets.hashes[shared_indices]),
                len(sets.sizes),
            )
        )

    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(shared_hashes), chunk_size):
        matrices = []
        for rows, columns, num_rows in sparse_matrices:
            chunk = slice(*columns.searchsorted([start, start + chunk_size]))
            matrices.append(
                np.zeros(
                    (num_rows, min(chunk_size, len(shared_hashes) - start)), np.float32
                )
            )
            matrices[-1][rows[chunk], columns[chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _sum_slices(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values))[offsets])
