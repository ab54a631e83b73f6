"""Queries that ingest listing pages and CSV files as raw postings and check source data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.distribute import spread
from jobloom.functions.identity import LISTING_COLUMNS, build_posting_id
from jobloom.operators import backfill, cards, collection, screening
from jobloom.plans import stages
from jobloom.plans.workspace import Workspace
from jobloom.sources.raw_files import audit_files
from jobloom.sources.tables import DataFolder

# Default reference date for backdating synthetic postings. It is fixed so that results are reproducible.
SYNTHETIC_AS_OF_DATE = date(2026, 3, 15)


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job cards from each stored page, with a prefix of their visible text."""
    return cards.explode_cards(_read_parsed_pages(spark, data_dir)).select(
        "page_id", "card_pos", "source_name", "card_text"
    )


def extract_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, company, location, salary, date and description from each card."""
    fields = [
        "job_title",
        "company_name",
        "location",
        "salary",
        "date_posted",
        "job_description",
    ]
    return cards.explode_cards(_read_parsed_pages(spark, data_dir)).select(
        "page_id", "card_pos", *fields
    )


def extract_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's absolute posting URL, falling back to the page URL if the card has no link."""
    return cards.explode_cards(_read_parsed_pages(spark, data_dir)).select(
        "page_id", "card_pos", "source_url", "has_link"
    )


def selector_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count selector matches per field, source and day to help detect page layout changes."""
    return cards.selector_usage(_read_parsed_pages(spark, data_dir))


def pages_to_raw_jobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the collection stage on the stored pages and return the raw postings it wrote."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    stages.collect_pages(
        workspace, data["listing_pages"], data["source_profiles"], data.vocabulary()
    )
    return workspace.page_postings().drop("source_rank")


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count for each stored page, or the reason it produced no postings."""
    data = DataFolder(spark, data_dir)
    parsed_df = cards.parse_pages(data["listing_pages"], data["source_profiles"])
    return collection.build_page_report(
        collection.screen_pages(parsed_df, data.vocabulary())
    )


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and cards per source dropped by fetch failures, screening, the row cap and the quality gate."""
    return collection.summarize_crawl_health(
        page_outcomes(spark, data_dir), DataFolder(spark, data_dir)["source_profiles"]
    )


def scan_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the input CSV files into the 14 raw columns, quarantining unreadable data."""
    workspace = Workspace.at(spark, out_dir)
    stages.collect_files(workspace, DataFolder(spark, data_dir)["raw_job_files"])
    return workspace.file_postings().drop("run_date")


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input file, flagging missing, empty, corrupt or duplicate files and header drift."""
    return audit_files(DataFolder(spark, data_dir)["raw_job_files"])


def extract_salary_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary phrase from each raw posting's description."""
    raw_df = spread(DataFolder(spark, data_dir)["raw_jobs"])
    return screening.with_salary_phrase(raw_df).select("ingest_seq", "salary_phrase")


def provisional_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw posting's employment type and experience level using the collection-stage rules."""
    raw_df = spread(DataFolder(spark, data_dir)["raw_jobs"])
    return screening.with_provisional_labels(raw_df).select(
        "ingest_seq", "employment_type", "experience_level"
    )


def stable_posting_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic ID for each raw posting by hashing its listing columns."""
    raw_df = spread(DataFolder(spark, data_dir)["raw_jobs"])
    return raw_df.select(
        "ingest_seq", build_posting_id(*LISTING_COLUMNS).alias("posting_id")
    )


def screen_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw posting as a plausible local job posting, or with its rejection reason."""
    data = DataFolder(spark, data_dir)
    screened_df = screening.with_screening_verdict(
        spread(data["raw_jobs"]), data["source_profiles"], data.vocabulary()
    )
    return screened_df.select("ingest_seq", "verdict")


def source_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source had enough valid postings in each run to pass the quality gate."""
    return screening.evaluate_batch_quality(DataFolder(spark, data_dir)["raw_jobs"])


def cap_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 raw postings per source and run, numbered in ingestion order."""
    data = DataFolder(spark, data_dir)
    return screening.cap_per_source(data["raw_jobs"], data["source_profiles"]).select(
        "ingest_seq",
        "run_date",
        "source_name",
        "source_position",
        "run_position",
        "job_id",
        "job_title",
    )


def source_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more rows each source needs to reach an equal share."""
    data = DataFolder(spark, data_dir)
    return backfill.source_shortfall(data["raw_jobs"], data["source_profiles"])


def backfill_from_templates(
    spark: SparkSession, data_dir: str, as_of: date = SYNTHETIC_AS_OF_DATE
) -> DataFrame:
    """Generate postings, flagged as synthetic, to fill each source's shortfall."""
    templates_df = DataFolder(spark, data_dir)["backfill_templates"]
    return backfill.generate_synthetic_postings(
        source_shortfall(spark, data_dir), templates_df, as_of
    )


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return cards.deduplicate_pages(
        cards.parse_pages(data["listing_pages"], data["source_profiles"])
    )
