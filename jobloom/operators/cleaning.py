"""Deduplicate, normalise and classify raw rows into one job per distinct posting.

Raw rows have the 14 text columns, a `run_date` used to resolve relative dates, and a unique `ingest_seq`
of any orderable type that defines ingestion order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    lower,
)
from pyspark.sql.types import StructType

from jobloom.distribute import get_first_row_per_key
from jobloom.functions import dates, labels, salary
from jobloom.functions.identity import LISTING_COLUMNS, duplicate_key, build_posting_id
from jobloom.functions.names import (
    standardize_company,
    standardize_description,
    standardize_source,
    standardize_title,
)
from jobloom.functions.places import normalize_location_text, standardize_location
from jobloom.functions.text import first_matching_label, default_if_empty, clean_text
from jobloom.schemas import CLEANED_JOBS, FLAGGED_JOBS, RAW_COLUMNS, TEXT, table
from jobloom.vocabulary import Rule, Vocabulary


def clean_postings(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Deduplicate by `job_id` and then by `duplicate_key`, keeping the earliest row, and clean the result.

    Rows of the same listing share a duplicate key, so listings need no separate deduplication pass. Each step does
    only the text processing that the next key needs: descriptions are not processed until after both shuffles.
    """
    deduped_by_id = get_first_row_per_key(with_job_id(raw), "job_id", "ingest_seq")
    deduped_by_key = get_first_row_per_key(
        with_duplicate_key(deduped_by_id, vocabulary), "duplicate_key", "ingest_seq"
    )
    return finalize_postings(deduped_by_key, vocabulary)


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def with_job_id(raw: DataFrame) -> DataFrame:
    """Add any missing raw columns and fill empty `job_id` values with a content hash."""
    conformed = with_missing_columns(raw, table(**dict.fromkeys(RAW_COLUMNS, TEXT)))
    return conformed.withColumn(
        "job_id",
        coalesce(default_if_empty("job_id"), build_posting_id(*LISTING_COLUMNS)),
    )


def with_duplicate_key(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Standardise source, title, company and location, and add a `duplicate_key` built from the last three."""
    name_cols = {
        "source_name": standardize_source("source_name"),
        "job_title": standardize_title("job_title"),
        "company_name": standardize_company("company_name"),
    }
    standardized = with_normalized_location(
        raw.withColumns(name_cols), vocabulary.place
    )
    return standardized.withColumn(
        "duplicate_key", duplicate_key("job_title", "company_name", "location")
    )


def finalize_postings(keyed_postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Clean the columns `with_duplicate_key` skips and return the 18 cleaned columns, plus `is_synthetic` if present."""
    return (
        keyed_postings.transform(with_normalized_text)
        .transform(with_labels, vocabulary.category)
        .transform(with_salary_range)
        .transform(with_posted_date)
        .withColumn("scraped_at", dates.parse_iso_timestamp("scraped_at"))
        .select(
            *(
                FLAGGED_JOBS
                if "is_synthetic" in keyed_postings.columns
                else CLEANED_JOBS
            ).names
        )
    )


def with_normalized_location(raw: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Replace `location` with its canonical name."""
    normalized = raw.withColumn("location", normalize_location_text("location"))
    return normalized.withColumn(
        "location", standardize_location(col("location"), rules)
    )


def with_normalized_text(raw: DataFrame) -> DataFrame:
    """Normalise the description, salary text, source-provided skill list and URL."""
    optional_cols = {
        name: clean_text(name) for name in ("salary", "skills", "source_url")
    }
    return raw.withColumns(
        {"job_description": standardize_description("job_description"), **optional_cols}
    )


def with_labels(tidied: DataFrame, category_rules: Sequence[Rule] = ()) -> DataFrame:
    """Infer category, experience level and employment type from the normalised title and description.

    Labels provided by the source take precedence. `category_inferred` is true if the category came from the rules.
    """
    description = col("_description")
    text = col("_text")
    source_category = col("job_category")
    space = lit(" ")
    return (
        tidied.withColumn("job_category", labels.clean_source_label(source_category))
        .withColumn("_description", lower("job_description"))
        .withColumn(
            "_text", concat(space, lower("job_title"), space, description, space)
        )
        .withColumns(
            {
                "category_inferred": source_category.isNull(),
                "job_category": coalesce(
                    source_category,
                    first_matching_label(text, category_rules, labels.OTHER_CATEGORY),
                ),
                "experience_level": labels.experience_level("experience_level", text),
                "employment_type": labels.employment_type(
                    "employment_type", description
                ),
            }
        )
        .drop("_description", "_text")
    )


def with_salary_range(
    tidied: DataFrame, riel_per_usd: float = salary.RIEL_PER_USD
) -> DataFrame:
    """Parse the normalised `salary` text into monthly USD minimum, maximum and midpoint, plus the original currency."""
    text = lower("salary")
    currency = col("salary_currency")
    is_yearly = col("_yearly")
    return (
        tidied.withColumns(
            {
                "salary_currency": salary.detect_currency(text),
                "_yearly": salary.is_yearly(text),
                "_amounts": salary.extract_amounts(text),
            }
        )
        .withColumns(
            {
                "salary_min": salary.to_monthly_usd(
                    array_min("_amounts"), currency, is_yearly, riel_per_usd
                ),
                "salary_max": salary.to_monthly_usd(
                    array_max("_amounts"), currency, is_yearly, riel_per_usd
                ),
            }
        )
        .withColumn("salary_avg", (col("salary_min") + col("salary_max")) / 2)
        .drop("_yearly", "_amounts")
    )


def with_posted_date(
    raw: DataFrame, formats: Mapping[str, str] = dates.DATE_FORMATS
) -> DataFrame:
    """Parse the `date_posted` text into a date, resolving relative dates against the row's `run_date`."""
    normalized = raw.withColumn("date_posted", dates.normalize_date_text("date_posted"))
    return normalized.withColumn(
        "date_posted",
        dates.parse_posted_date(col("date_posted"), col("run_date"), formats),
    )
