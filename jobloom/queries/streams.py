"""Queries that replay a stored table through a streaming job in batches, restarting the job for each batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobloom.sources.snapshots import Snapshot
from jobloom.sources.tables import DataFolder
from jobloom.storage import new_shared_dir
from jobloom.streaming import crawl, jobs_table
from jobloom.streaming.batches import replay_table
from jobloom.streaming.category_summary import read_category_summary


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing pages and return their raw postings, ingesting each page only once."""
    data = DataFolder(spark, data_dir)
    start_query = partial(
        crawl.start_page_ingest,
        profiles=data["source_profiles"],
        vocabulary=data.vocabulary(),
    )
    return _replay_as_stream(data["listing_pages"], "page_id", start_query)[
        "postings"
    ].drop("source_rank")


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw postings and return the cleaned jobs, each emitted on its first occurrence."""
    data = DataFolder(spark, data_dir)
    start_query = partial(crawl.start_cleaning, vocabulary=data.vocabulary())
    return _replay_as_stream(data["raw_jobs"], "ingest_seq", start_query)["jobs"]


def stream_daily_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed raw postings per source and scrape date, including late-arriving data."""
    raw_df = DataFolder(spark, data_dir)["raw_jobs"].select(
        "ingest_seq", "run_date", "source_name", "scraped_at"
    )
    return _replay_as_stream(raw_df, "ingest_seq", crawl.start_daily_source_counts)[
        "daily_source_counts"
    ]


def stream_upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into the stored jobs as a stream and return the final table."""
    data = DataFolder(spark, data_dir)
    start_query = partial(jobs_table.start_jobs_upsert, stored=data["stored_jobs"])
    return jobs_table.read_current_jobs(
        _replay_as_stream(data["staged_jobs"], "load_seq", start_query)
    )


def stream_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the category summary as the staged rows stream in and return the result."""
    data = DataFolder(spark, data_dir)
    start_query = partial(
        jobs_table.start_jobs_upsert, stored=data["stored_jobs"], summarise=True
    )
    return read_category_summary(
        _replay_as_stream(data["staged_jobs"], "load_seq", start_query)
    )


def _replay_as_stream(
    df: DataFrame, order: str, start_query: Callable[..., StreamingQuery]
) -> Snapshot:
    work_dir = new_shared_dir(df.sparkSession, "stream")
    replay_table(
        df,
        order,
        f"{work_dir}/inbox",
        partial(start_query, out_dir=f"{work_dir}/output"),
    )
    return Snapshot(df.sparkSession, f"{work_dir}/output")
