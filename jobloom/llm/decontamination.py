"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are joined on seeds (short word n-grams). Each pair that shares enough seeds is tiled
following Wise (1993): repeatedly find the longest common run of unmarked words with Karp-Rabin hashes and mark it in
both texts. Coverage, the fraction of the item covered by tiles, does not depend on tile order, so an item is detected
even if its sentences were reordered or interleaved with other text.

Words are case-insensitive runs of letters and digits in any script. Null texts are treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from jobloom.distribute import spread
from jobloom.llm.batches import sizes_to_run_ids, sizes_to_run_positions, slice_batches
from jobloom.llm.frames import (
    broadcast_if_few_rows,
    join_narrow_table,
    text_or_empty,
    unique_column_name,
)
from jobloom.llm.words import (
    SPLIT_AT_PUNCTUATION,
    normalize_unicode,
    mix_hashes,
    hash_shingles,
    compute_rolling_hashes,
    hash_words,
)
from jobloom.storage import materialize

# Caps the Bloom filter of item seeds at 16 MB. A larger benchmark only lets more false positives reach the join.
BLOOM_FILTER_WORDS = 2**21
_BLOOM_FILTER_SHIFTS = (40, 46, 52)

_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int64()))
)


@dataclass(frozen=True)
class TilingConfig:
    """A tile has at least `min_match` words, and an item has leaked if tiles cover `min_coverage` of its words.

    A seed is common if it occurs in more than `common_seed_documents` texts; this only affects the query plan.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    common_seed_documents: int = 1000


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the pairs of `documents` (doc_id, text) and `benchmark` (item_id, text) in which the item has leaked.

    Each row has doc_id, doc_hash, item_id, item_words, covered_words, coverage, and the `tiles` in word positions.
    Ties between equally long runs go to the earliest in the item and then in the document. Duplicate rows count
    once, and null is treated as a regular id. An item shorter than one tile matches nothing.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "doc_hash", xxhash64("text")
    )
    items = benchmark.select("item_id", text_or_empty().alias("item_text")).distinct()
    items = materialize(items.withColumn("item_hash", xxhash64("item_text")))

    seeds = materialize(_build_item_seeds(items, config.min_match))
    hits = materialize(
        _find_seed_hits(
            spread(texts.select("doc_hash", "text")), seeds, config.min_match
        ).distinct()
    )
    candidates = materialize(_find_candidate_pairs(seeds, hits, config))

    def compute_tiles(item_texts: pa.Array, doc_texts: pa.Array) -> pa.Array:
        tiles = []
        for batch in slice_batches(
            [pa.record_batch({"item": item_texts, "text": doc_texts})]
        ):
            word_columns = (
                np.split(words, np.cumsum(counts)[:-1])
                for words, counts in map(_words, batch.columns)
            )
            tiles += [
                greedy_string_tiling(item, text, config.min_match)
                for item, text in zip(*word_columns, strict=True)
            ]
        return pa.array(tiles, _TILES_TYPE)

    tiles_udf = arrow_udf(
        compute_tiles, "array<struct<item_start: long, doc_start: long, length: long>>"
    ).asNondeterministic()
    covered_words = aggregate(
        "tiles.length", lit(0).cast("long"), lambda total, length: total + length
    )
    return (
        join_narrow_table(texts, candidates, "doc_hash")
        .join(items, "item_hash")
        .withColumn("tiles", tiles_udf("item_text", "text"))
        .withColumns(
            {
                "covered_words": covered_words,
                "coverage": covered_words / col("item_words"),
            }
        )
        .filter(col("coverage") >= config.min_coverage)
        .select(
            "doc_id",
            "doc_hash",
            "item_id",
            "item_words",
            "covered_words",
            "coverage",
            "tiles",
        )
        .distinct()
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add `contaminated`, the leaked item count `n_items`, and the `item_id` and `coverage` of the most covered item.

    Ties go to the smallest item id. `item_id` and `coverage` are null for a clean document.
    """
    top_item_id = F.min(struct((-col("coverage")).alias("uncovered"), "item_id"))[
        "item_id"
    ].alias("item_id")
    leak_col = unique_column_name(documents, "_leak")
    summary = struct(
        count("*").alias("n_items"), top_item_id, F.max("coverage").alias("coverage")
    ).alias(leak_col)
    leaks = (
        find_leaks(documents, benchmark, config)
        .groupBy("doc_id", "doc_hash")
        .agg(summary)
    )
    leak = col(leak_col)
    new_columns = {
        "contaminated": leak.isNotNull(),
        "n_items": coalesce(leak["n_items"], lit(0)),
        "item_id": leak["item_id"],
        "coverage": leak["coverage"],
    }
    return _join_leaks(documents, leaks, "left").withColumns(new_columns).drop(leak_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the documents that contain no leaked item, unchanged. An empty benchmark keeps every row."""
    leaks = (
        find_leaks(documents, benchmark, config).select("doc_id", "doc_hash").distinct()
    )
    return _join_leaks(documents, leaks, "left_anti")


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two word hash sequences as (item start, text start, length), longest first."""
    # A word is marked by replacing it with a unique sentinel, so it cannot match again.
    item, text = item.copy(), text.copy()
    sentinels = mix_hashes(np.arange(1, len(item) + len(text) + 1, dtype=np.uint64))
    tiles, max_length = [], min(len(item), len(text))
    while (
        length := _longest_common_run(item, text, min_match, max_length)
    ) >= min_match:
        item_hashes = compute_rolling_hashes(item, length)
        text_hashes = compute_rolling_hashes(text, length)
        for start in np.flatnonzero(np.isin(item_hashes, text_hashes)).tolist():
            item_span = slice(start, start + length)
            if (item[item_span] == sentinels[item_span]).any():
                continue
            candidates = np.flatnonzero(text_hashes == item_hashes[start])
            if (
                text_start := next(
                    (
                        int(pos)
                        for pos in candidates
                        if (text[pos : pos + length] == item[item_span]).all()
                    ),
                    -1,
                )
            ) >= 0:
                tiles.append((start, text_start, length))
                item[item_span], text[text_start : text_start + length] = (
                    sentinels[item_span],
                    sentinels[len(item) :][text_start : text_start + length],
                )
                text_hashes[max(text_start - length + 1, 0) : text_start + length] = 0
        max_length = length - 1
    return tiles


def _longest_common_run(
    item: np.ndarray, text: np.ndarray, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest common run. The result is below `min_length` if none is that long."""
    best_length = min_length - 1
    while best_length < max_length:
        length = (
            min_length
            if best_length < min_length
            else (best_length + max_length + 1) // 2
        )
        if np.isin(
            compute_rolling_hashes(item, length), compute_rolling_hashes(text, length)
        ).any():
            best_length = length
        else:
            max_length = length - 1
    return best_length


def _join_leaks(documents: DataFrame, leaks: DataFrame, how: str) -> DataFrame:
    """Join on the hashes of text and id, which also distinguish rows with null or duplicate ids."""
    join_keys = text_key, id_key = [
        unique_column_name(documents, name) for name in ("_text_hash", "_id_hash")
    ]
    keyed_df = documents.withColumns(
        {text_key: xxhash64(text_or_empty()), id_key: xxhash64("doc_id")}
    )
    leaks = leaks.withColumns(
        {text_key: col("doc_hash"), id_key: xxhash64("doc_id")}
    ).drop("doc_id", "doc_hash")
    return join_narrow_table(keyed_df, materialize(leaks), join_keys, how).drop(
        *join_keys
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(normalize_unicode(texts), SPLIT_AT_PUNCTUATION)


def _build_item_seeds(items: DataFrame, shingle_size: int) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "item_text"):
            words, word_counts = _words(batch["item_text"])
            seeds, seed_counts = hash_shingles(words, word_counts, shingle_size)
            row_indices = sizes_to_run_ids(seed_counts)
            item_columns = {
                "item_hash": batch["item_hash"].take(row_indices),
                "item_words": word_counts[row_indices],
            }
            yield pa.record_batch(
                {
                    **item_columns,
                    "seed": seeds.view(np.int64),
                    "start": sizes_to_run_positions(seed_counts),
                }
            )

    seeds = items.drop("item_id").mapInArrow(
        extract_seeds, "item_hash long, item_words long, seed long, start long"
    )
    return seeds.filter(col("item_words") >= shingle_size).distinct()


def _find_seed_hits(texts: DataFrame, seeds: DataFrame, shingle_size: int) -> DataFrame:
    """Return each text's seeds that pass a Bloom filter of the item seeds. The rest are dropped before the shuffle."""
    filter_size = min(2 ** (4 * seeds.count()).bit_length(), BLOOM_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    filter_words = (
        seeds.groupBy(col("seed").bitwiseAND(filter_size - 1))
        .agg(expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    bloom = np.zeros(filter_size, np.int64)
    bloom[filter_words[0].to_numpy()] = filter_words[1].to_numpy()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def filter_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_seeds, seed_counts = hash_shingles(*_words(batch["text"]), shingle_size)
            doc_seeds = doc_seeds.view(np.int64)
            row_indices = sizes_to_run_ids(seed_counts)
            for shift in _BLOOM_FILTER_SHIFTS:
                passed = np.flatnonzero(
                    bloom_broadcast.value[doc_seeds & filter_size - 1]
                    >> (doc_seeds >> shift & 63)
                    & 1
                )
                doc_seeds = doc_seeds[passed]
                row_indices = row_indices[passed]
            yield pa.record_batch(
                {"doc_hash": batch["doc_hash"].take(row_indices), "seed": doc_seeds}
            )

    return texts.mapInArrow(filter_seeds, "doc_hash long, seed long")


def _find_candidate_pairs(
    seeds: DataFrame, hits: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the pairs whose shared seeds span enough of the item's words, an upper bound on tile coverage.

    Words in common seeds, such as a boilerplate instruction, are assumed covered and skip the join, as long as they
    are too few to reach `min_coverage` on their own.
    """
    doc_frequencies = materialize(
        hits.groupBy("seed").agg(count("*").alias("documents"))
    )
    item_window = Window.partitionBy("item_hash", "item_words")
    rank = dense_rank().over(item_window.orderBy(desc("heat"), "word"))
    assumed_covered = (col("heat") > config.common_seed_documents) & (
        rank / col("item_words") < config.min_coverage
    )
    selective_seeds = (
        seeds.join(broadcast_if_few_rows(doc_frequencies), "seed")
        .withColumn(
            "word", explode(sequence("start", col("start") + config.min_match - 1))
        )
        .repartition("item_hash")
        .withColumn(
            "heat", F.max("documents").over(Window.partitionBy("item_hash", "word"))
        )
        .withColumn("granted", when(assumed_covered, rank).otherwise(0))
        .withColumn("granted_words", F.max("granted").over(item_window))
        .filter("granted = 0")
        .select("seed", "item_hash", "item_words", "granted_words", "word")
    )
    return (
        hits.join(broadcast_if_few_rows(materialize(selective_seeds)), "seed")
        .groupBy("doc_hash", "item_hash", "item_words", "granted_words")
        .agg(count_distinct("word").alias("touched"))
        .filter(
            (col("touched") + col("granted_words")) / col("item_words")
            >= config.min_coverage
        )
        .select("doc_hash", "item_hash", "item_words")
    )
