"""Duplicate analysis: deduplication outcomes, overlap between sources and posting lifetimes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    nullif,
    sha2,
    sort_array,
    unhex,
    when,
)

from jobloom.distribute import (
    get_first_row_per_key,
    spread,
    with_group_aggregates,
    with_nested_group_aggregates,
)
from jobloom.functions.identity import LISTING_COLUMNS
from jobloom.functions.names import standardize_source
from jobloom.functions.text import NOT_SPECIFIED, empty_if_null, normalize_whitespace
from jobloom.operators.cleaning import with_duplicate_key, with_job_id
from jobloom.operators.components import connected_components
from jobloom.operators.sets import aggregate_cooccurrences
from jobloom.storage import materialize
from jobloom.vocabulary import Vocabulary

KEPT = "kept"
DEDUP_PASSES = ("same_id", "same_listing", "same_posting")
REPOST_AFTER_DAYS = 7


def prepare_observations(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return every raw row with its id, standardised names and `duplicate_key`: this module's `observations` input."""
    return with_duplicate_key(spread(_select_key_columns(raw)), vocabulary)


def label_duplicates(observations: DataFrame) -> DataFrame:
    """Label each row with the dedup pass that removes it (`outcome`) and the row that pass keeps (`duplicate_of`).

    The passes deduplicate by id, by listing and by duplicate key, each on the output of the previous one. The first
    row of a duplicate key is also the first of its listing, so the last two passes share one shuffle of the same rows.
    """
    seq = col("ingest_seq")
    min_seq = F.min("ingest_seq")
    columns = ["ingest_seq", "run_date", "source_name", "job_id", "duplicate_key"]
    keyed = observations.select(*columns, _build_listing_key().alias("listing"))
    by_id = materialize(
        with_group_aggregates(keyed, "job_id", "ingest_seq", same_id=min_seq)
    )

    deduped_by_id = by_id.filter(seq == col("same_id"))
    aggregates_by_key = {
        "duplicate_key": {"same_posting": min_seq},
        "listing": {"same_listing": min_seq},
    }
    by_posting = with_nested_group_aggregates(
        deduped_by_id, "ingest_seq", aggregates_by_key
    )

    all_rows = by_posting.unionByName(
        by_id.filter(seq != col("same_id")), allowMissingColumns=True
    )
    return all_rows.select(
        *columns,
        coalesce(
            *(when(col(name) != seq, name) for name in DEDUP_PASSES), lit(KEPT)
        ).alias("outcome"),
        coalesce(*(nullif(name, seq) for name in DEDUP_PASSES)).alias("duplicate_of"),
    )


def build_dedup_report(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count input rows, rows removed by each `label_duplicates` pass and rows kept, per run and source.

    Only the row count after each pass is needed, so rows with a duplicate id are dropped before standardisation.
    """
    keyed = with_duplicate_key(
        get_first_row_per_key(_select_key_columns(raw), "job_id", "ingest_seq"),
        vocabulary,
    )
    group_cols = ["run_date", "source_name"]
    deduped_by_id = materialize(
        keyed.select(
            *group_cols,
            "ingest_seq",
            "duplicate_key",
            _build_listing_key().alias("listing"),
        )
    )
    steps = [
        raw.withColumn("source_name", standardize_source("source_name")),
        deduped_by_id,
        get_first_row_per_key(deduped_by_id, "listing", "ingest_seq"),
        get_first_row_per_key(deduped_by_id, "duplicate_key", "ingest_seq"),
    ]
    unioned = reduce(
        DataFrame.union,
        (df.select(*group_cols, lit(n).alias("step")) for n, df in enumerate(steps)),
    )
    row_counts = [count_if(col("step") == n) for n in range(len(steps))]
    return unioned.groupBy(*group_cols).agg(
        row_counts[0].alias("rows_in"),
        *(
            (row_counts[n] - row_counts[n + 1]).alias(f"removed_{name}")
            for n, name in enumerate(DEDUP_PASSES)
        ),
        (row_counts[0] - row_counts[-1]).alias("duplicates_removed"),
        row_counts[-1].alias("rows_kept"),
    )


def duplicate_clusters(observations: DataFrame) -> DataFrame:
    """Cluster rows transitively by shared id or duplicate key, matching a vacancy across title changes and reposts.

    Keys with an empty or placeholder title or company do not link rows. The graph has one node per id, identified
    by the id's first `ingest_seq`, so repeated observations do not increase its size.
    """
    placeholder_pattern = f"(?:{NOT_SPECIFIED.lower()})?"
    key = col("duplicate_key")
    linking_key = when(~key.rlike(rf"\A(?:[^|]*\|)?{placeholder_pattern}\|"), key)
    keyed = observations.select(
        "ingest_seq", "job_id", linking_key.alias("duplicate_key")
    )
    rows = materialize(
        with_group_aggregates(
            keyed, "job_id", "ingest_seq", node=F.min("ingest_seq")
        ).drop("job_id")
    )

    node_keys = rows.filter(key.isNotNull()).select("node", "duplicate_key").distinct()
    edges = with_group_aggregates(
        node_keys, "duplicate_key", "node", first=F.min("node")
    ).select("node", "first")

    # Join the component to each id's first row only, then propagate it to the rest, so a hot id cannot skew the join.
    components = connected_components(edges).withColumnRenamed("node", "ingest_seq")
    joined = rows.select("ingest_seq", "node").join(components, "ingest_seq", "left")
    clustered = with_group_aggregates(
        joined, "node", "ingest_seq", cluster_id=F.min(coalesce("component", "node"))
    )
    members = materialize(clustered.select("ingest_seq", "cluster_id"))
    return with_group_aggregates(
        members, "cluster_id", "ingest_seq", cluster_size=count("*")
    )


def compute_source_overlap(observations: DataFrame) -> DataFrame:
    """Compute the shared posting count, per-source totals and Jaccard similarity for each overlapping source pair."""
    source_sets = (
        observations.select("duplicate_key", "source_name")
        .distinct()
        .groupBy("duplicate_key")
        .agg(sort_array(collect_list("source_name")).alias("sources"))
        .groupBy("sources")
        .agg(count("*").alias("postings"))
    )
    pairs = aggregate_cooccurrences(source_sets, "sources", "postings")
    return pairs.select(
        col("a").alias("source_a"),
        col("b").alias("source_b"),
        col("postings").alias("shared_postings"),
        "postings_a",
        "postings_b",
        (pairs.postings / (pairs.postings_a + pairs.postings_b - pairs.postings)).alias(
            "jaccard"
        ),
    )


def compute_posting_lifetimes(
    observations: DataFrame, repost_after_days: int = REPOST_AFTER_DAYS
) -> DataFrame:
    """Sessionize each posting into one row per active period; a gap longer than `repost_after_days` starts a new one.

    Observations are pre-aggregated, so each window partition holds at most one row per day and source.
    """
    posting_window = Window.partitionBy("duplicate_key").orderBy("run_date")
    is_repost = (
        datediff("run_date", lag("run_date").over(posting_window)) > repost_after_days
    )
    return (
        observations.groupBy("duplicate_key", "run_date", "source_name")
        .agg(count("*").alias("sightings"))
        .withColumn("reappears", is_repost)
        .withColumn(
            "spell_no", (count_if("reappears").over(posting_window) + 1).cast("int")
        )
        .groupBy("duplicate_key", "spell_no")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            (datediff(F.max("run_date"), F.min("run_date")) + 1).alias("days_open"),
            F.sum("sightings").alias("sighting_count"),
            count_distinct("source_name").alias("source_count"),
        )
    )


def _select_key_columns(raw: DataFrame) -> DataFrame:
    return with_job_id(raw).select("ingest_seq", "run_date", "job_id", *LISTING_COLUMNS)


def _build_listing_key() -> Column:
    """Hash the listing columns. Cleaned text is never empty and has no newlines, so the delimiter is unambiguous."""
    *name_cols, url_col = LISTING_COLUMNS
    return unhex(
        sha2(
            concat_ws(
                "\n",
                *map(empty_if_null, name_cols),
                empty_if_null(normalize_whitespace(url_col)),
            ),
            256,
        )
    )
