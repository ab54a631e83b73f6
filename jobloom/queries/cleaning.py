"""Queries for the cleaning stage, its individual transformations, and duplicate analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.distribute import spread
from jobloom.functions.dates import parse_iso_timestamp
from jobloom.functions.names import (
    standardize_company,
    standardize_source,
    standardize_title,
)
from jobloom.operators import cleaning, duplicates, history, places
from jobloom.plans import stages
from jobloom.plans.workspace import Workspace
from jobloom.schemas import SALARY_COLUMNS
from jobloom.sources.tables import DataFolder, read_parquet, write_parquet


def clean_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the cleaning stage on the raw table and return the cleaned jobs it wrote."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    stages.clean(workspace, data["raw_jobs"], data.vocabulary())
    return workspace.cleaned_jobs()


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the free-text fields of each raw posting and fill missing values with defaults."""
    return cleaning.with_normalized_text(_read_raw_jobs(spark, data_dir)).select(
        "ingest_seq",
        standardize_source("source_name").alias("source_name"),
        standardize_company("company_name").alias("company_name"),
        "salary",
        "job_description",
        "skills",
        "source_url",
    )


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized job title of each raw posting."""
    return _read_raw_jobs(spark, data_dir).select(
        "ingest_seq", standardize_title("job_title").alias("job_title")
    )


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized location of each raw posting."""
    rules = DataFolder(spark, data_dir).vocabulary().place
    return cleaning.with_normalized_location(
        _read_raw_jobs(spark, data_dir), rules
    ).select("ingest_seq", "location")


def classify_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's category and whether it was inferred from keyword rules."""
    labeled_df = cleaning.with_labels(
        _read_normalized_jobs(spark, data_dir),
        DataFolder(spark, data_dir).vocabulary().category,
    )
    return labeled_df.select(
        "ingest_seq", "job_category", col("category_inferred").alias("inferred")
    )


def classify_level_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's experience level and employment type, either supplied or inferred."""
    return cleaning.with_labels(_read_normalized_jobs(spark, data_dir)).select(
        "ingest_seq", "experience_level", "employment_type"
    )


def parse_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw posting's salary range in USD per month, along with its original currency."""
    return cleaning.with_salary_range(_read_normalized_jobs(spark, data_dir)).select(
        "ingest_seq", *SALARY_COLUMNS, "salary_currency"
    )


def parse_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw posting's `date_posted` into a calendar date."""
    return cleaning.with_posted_date(_read_raw_jobs(spark, data_dir)).select(
        "ingest_seq", "date_posted"
    )


def normalize_scraped_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw posting's `scraped_at` into a timestamp with second precision."""
    return DataFolder(spark, data_dir)["raw_jobs"].select(
        "ingest_seq", parse_iso_timestamp("scraped_at").alias("scraped_at")
    )


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location strings that match no location rule, each with the closest known spelling."""
    data = DataFolder(spark, data_dir)
    return places.find_unmapped_locations(data["raw_jobs"], data.vocabulary().place)


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw posting as kept, or with the deduplication pass that drops it and the row it duplicates."""
    return duplicates.label_duplicates(_read_observations(spark, data_dir)).drop(
        "run_date", "source_name"
    )


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, rows dropped by each deduplication pass, and kept rows per run and source."""
    data = DataFolder(spark, data_dir)
    return duplicates.build_dedup_report(data["raw_jobs"], data.vocabulary())


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw posting to a cluster of duplicates linked transitively by matching IDs or content."""
    return duplicates.duplicate_clusters(_read_observations(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct postings shared by each pair of sources."""
    return duplicates.compute_source_overlap(_read_observations(spark, data_dir))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each posting was active, how many sources listed it, and when it was reposted."""
    return duplicates.compute_posting_lifetimes(_read_observations(spark, data_dir))


def posting_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each posting's version history: title, company, location and salary changes across runs."""
    data = DataFolder(spark, data_dir)
    path = Workspace.at(spark, out_dir).extract_path("posting_history")
    history_df = history.build_posting_history(data["raw_jobs"], data.vocabulary())
    write_parquet(history_df, path)
    return read_parquet(spark, path, history_df.schema)


def _read_raw_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(DataFolder(spark, data_dir)["raw_jobs"])


def _read_normalized_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_normalized_text(_read_raw_jobs(spark, data_dir)).withColumn(
        "job_title", standardize_title("job_title")
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return duplicates.prepare_observations(data["raw_jobs"], data.vocabulary())
