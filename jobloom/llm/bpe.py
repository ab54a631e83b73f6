"""Vectorized byte-level BPE that replays the merges over a corpus instead of word by word.

Each task deduplicates the words in its share of the corpus and concatenates them. An inverted index maps each
merge to the positions of the token pairs it joins. The merges are applied in rank order to all their positions
at once, and only the pairs adjacent to a merged pair are re-indexed.
"""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobloom.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_ids,
    sizes_to_run_positions,
    find_runs,
    sliced_udf,
    to_struct_array,
    flatten_text_bytes,
)
from jobloom.llm.bpe_words import SPLIT_PATTERN, split_words
from jobloom.llm.frames import text_or_empty, with_struct_fields

# Bytes of text per merge replay. Larger batches deduplicate more words but need about 16 times their size in memory.
REPLAY_BYTES = 4 * 2**20

_SENTINEL = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary in which a token's id is also the rank of every merge that produces it."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    part_of_earlier: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Ranks":
        """Load a vocabulary from a driver-local file with one Base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Ranks":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        part_of_earlier = np.isin(
            np.arange(len(tokens)),
            np.append(left[merged < left], right[merged < right]),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        return cls(
            tokens,
            byte_ids,
            keys,
            np.append(merged, _SENTINEL).astype(np.int32),
            part_of_earlier,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or a sentinel above all ranks if the pair has no merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _SENTINEL
        )


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full and add `token_ids` and their count, `n_tokens`, without a shuffle.

    Each match of `pattern` is encoded independently. The lowest-ranked pair merges first, and ties go to the
    leftmost. Special token strings are treated as ordinary text. A null or empty text has no tokens, and duplicate
    rows are preserved. With `round_trip`, the same pass also adds `decoded`, as `decode` would.
    """
    ranks_broadcast = documents.sparkSession.sparkContext.broadcast(vars(ranks))

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        local_ranks = Ranks(**ranks_broadcast.value)
        ids = _encode(texts, local_ranks, pattern)
        decoded = {"decoded": _decode(ids, local_ranks)} if round_trip else {}
        return to_struct_array(
            token_ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **decoded
        )

    schema = "token_ids array<int>, n_tokens long" + ", decoded binary" * round_trip
    return with_struct_fields(
        documents, sliced_udf(encode_batch, schema, REPLAY_BYTES)(text_or_empty())
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` to bytes in `decoded`, which is null if the list is null or has a null or unknown id."""
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vars(ranks))
    decode_udf = sliced_udf(
        lambda ids: _decode(ids, Ranks(**ranks_broadcast.value)), "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf(col("token_ids")))


class _MergeReplay:
    """Distinct words stored contiguously as linked lists of tokens. A final sentinel position terminates every list."""

    def __init__(self, words: pa.Array, ranks: Ranks) -> None:
        data, self.offsets = flatten_text_bytes(words)
        self.ranks = ranks
        self.token = np.append(ranks.byte_ids[data], np.int32(_SENTINEL))
        self.after = np.arange(1, len(data) + 2, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.offsets[1:] - 1] = self.after[-1] = self.before[
            self.offsets[:-1]
        ] = len(data)

        # A word that is in the vocabulary is encoded as a single token, even if no merges produce it.
        vocab_ids = pc.index_in(words, ranks.tokens).fill_null(_SENTINEL).to_numpy()
        self.token[:-1][
            np.repeat(vocab_ids != _SENTINEL, np.diff(self.offsets))
        ] = _SENTINEL
        self.token[self.offsets[:-1][vocab_ids != _SENTINEL]] = vocab_ids[
            vocab_ids != _SENTINEL
        ]

        self.pair_rank = np.full(len(self.token), _SENTINEL, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        for start in range(0, len(data), 2**18):
            self._index(np.arange(start, min(start + 2**18, len(data)), dtype=np.int32))

    def run(self) -> pa.ListArray:
        """Apply every merge and return the token ids of each word."""
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            indexed_positions = np.concatenate(self.positions.pop(rank))
            if (
                candidates := indexed_positions[
                    self.pair_rank[indexed_positions] == rank
                ]
            ).size:
                candidates.sort()
                self._merge(
                    rank, self._ready(rank, candidates[find_runs(candidates)[0]])
                )
        has_token = self.token != _SENTINEL
        return pa.ListArray.from_arrays(
            sizes_to_offsets(has_token)[self.offsets].astype(np.int32),
            self.token[has_token],
        )

    def _index(self, positions: np.ndarray) -> None:
        """Add the pairs that start at `positions` to the inverted index, keyed by merge rank."""
        self.pair_rank[positions] = merge_ranks = self.ranks.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        order = merge_ranks.argsort()[: np.count_nonzero(merge_ranks != _SENTINEL)]
        positions = positions[order]
        merge_ranks = merge_ranks[order]
        starts, sizes = find_runs(merge_ranks)
        for rank, start, size in zip(
            merge_ranks[starts].tolist(), starts.tolist(), sizes.tolist(), strict=True
        ):
            if rank not in self.positions:
                heapq.heappush(self.waiting, rank)
            self.positions.setdefault(rank, []).append(positions[start : start + size])

    def _ready(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Return the positions that can merge in one batch with the same result as merging left to right."""
        positions = candidates
        if (overlaps := self.after[candidates[:-1]] == candidates[1:]).any():
            positions = candidates[
                sizes_to_run_positions(find_runs(sizes_to_offsets(~overlaps))[1]) % 2
                == 0
            ]
        if not self.ranks.part_of_earlier[rank]:
            return positions

        # If a merge creates a lower-ranked pair, that pair takes priority over the remaining merges in its word.
        new_tokens = np.full(len(positions), rank)
        left = self.token[self.before[positions]]
        left[1:][self.before[positions[1:]] == self.after[positions[:-1]]] = rank
        right = self.token[self.after[self.after[positions]]]
        creates_lower_rank = (
            np.minimum(
                self.ranks.merged(left, new_tokens),
                self.ranks.merged(new_tokens, right),
            )
            < rank
        )
        if not creates_lower_rank.any():
            return positions
        self._index(candidates)
        starts, sizes = find_runs(self.offsets.searchsorted(positions, "right"))
        prefix_counts = sizes_to_offsets(creates_lower_rank)[:-1]
        return positions[prefix_counts == np.repeat(prefix_counts[starts], sizes)]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        self.token[positions] = rank
        self.token[right_positions] = self.pair_rank[right_positions] = _SENTINEL
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        self._index(np.concatenate([self.before[positions], positions]))


def _encode(texts: pa.Array, ranks: Ranks, pattern: str) -> pa.ListArray:
    words, word_offsets = split_words(texts, pattern)
    words = words.dictionary_encode()
    ids = _MergeReplay(words.dictionary, ranks).run().take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)


def _decode(id_lists: pa.ListArray, ranks: Ranks) -> pa.Array:
    ids = id_lists.flatten()
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(ranks.tokens)))
    tokens = ranks.tokens.take(pc.if_else(in_range, ids, None))
    is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
    if tokens.null_count:
        is_invalid[
            sizes_to_run_ids(counts)[tokens.is_null().to_numpy(zero_copy_only=False)]
        ] = True
    token_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(counts).astype(np.int32), tokens, mask=pa.array(is_invalid)
    )
    return pc.binary_join(token_lists, b"")
