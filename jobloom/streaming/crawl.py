"""Streaming jobs that ingest, clean and monitor data while the crawl runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from jobloom.distribute import run_concurrently
from jobloom.functions.dates import parse_iso_timestamp, to_utc_date
from jobloom.functions.names import standardize_source
from jobloom.operators import cleaning, collection
from jobloom.operators.cards import parse_pages
from jobloom.sources.snapshots import Snapshot
from jobloom.storage import materialize
from jobloom.streaming.batches import (
    deduplicate_stream,
    deduplicate_arrow_rows,
    start_publishing,
)
from jobloom.vocabulary import Vocabulary


def start_page_ingest(
    pages: DataFrame,
    profiles: DataFrame,
    vocabulary: Vocabulary,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each new page's postings to `postings` and its outcome to `pages`, exactly once."""

    def ingest_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        screened_df = materialize(collection.screen_pages(batch_df, vocabulary))
        run_concurrently(
            snapshot.spark,
            postings=lambda: snapshot.append(
                "postings", collection.page_postings(screened_df)
            ),
            pages=lambda: snapshot.append(
                "pages", collection.build_page_report(screened_df)
            ),
        )

    parsed_df = parse_pages(
        pages,
        profiles,
        choose=partial(deduplicate_arrow_rows, key="page_id", order="scraped_at"),
    )
    return start_publishing(
        deduplicate_stream(parsed_df, "page_id", "scraped_at", thinned=True),
        out_dir,
        ingest_batch,
        every,
    )


def start_cleaning(
    raw: DataFrame, vocabulary: Vocabulary, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that cleans postings and appends the first occurrence of each to the `jobs` table.

    The result matches batch cleaning as long as micro-batches arrive in `ingest_seq` order.
    """

    def clean_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        snapshot.append("jobs", cleaning.finalize_postings(batch_df, vocabulary))

    deduped_by_id_df = deduplicate_stream(
        cleaning.with_job_id(raw), "job_id", "ingest_seq"
    )
    keyed_df = cleaning.with_duplicate_key(deduped_by_id_df, vocabulary)
    return start_publishing(
        deduplicate_stream(keyed_df, "duplicate_key", "ingest_seq"),
        out_dir,
        clean_batch,
        every,
    )


def start_daily_source_counts(
    raw: DataFrame, out_dir: str, every: str | None = None, state_partitions: int = 4
) -> StreamingQuery:
    """Start a query that maintains the `daily_source_counts` table.

    The state holds one row per source and day regardless of volume, and each state partition writes files in every
    micro-batch, so the query uses a few `state_partitions` instead of the session's shuffle partition count.
    """

    def overwrite_counts(counts_df: DataFrame, snapshot: Snapshot) -> None:
        snapshot.replace("daily_source_counts", counts_df)

    return start_publishing(
        daily_source_counts(raw),
        out_dir,
        overwrite_counts,
        every,
        "complete",
        state_partitions,
    )


def daily_source_counts(raw: DataFrame) -> DataFrame:
    """Count total and late-arriving sightings per source and UTC scrape date, for batch or streaming input."""
    normalized_df = raw.withColumn(
        "scraped_at", parse_iso_timestamp("scraped_at")
    ).withColumns(
        {
            "source_name": standardize_source("source_name"),
            "scrape_date": to_utc_date("scraped_at"),
        }
    )
    return normalized_df.groupBy("source_name", "scrape_date").agg(
        count("*").alias("sighting_count"),
        count_if(col("run_date") > col("scrape_date")).alias("late_count"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
