"""Apply the collection rules to records that are already parsed, such as those delivered by an external collector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, count, count_if, lower, row_number

from jobloom.distribute import broadcast_if_small
from jobloom.functions.labels import infer_provisional_labels
from jobloom.functions.places import COUNTRY
from jobloom.functions.salary import extract_salary_phrase
from jobloom.functions.screening import (
    QualityGate,
    is_detail_link,
    has_company_or_salary,
    verdict,
)
from jobloom.functions.text import (
    normalize_whitespace,
    normalize_long_text_whitespace,
    clean_text,
)
from jobloom.operators.collection import POSTINGS_PER_FETCH
from jobloom.vocabulary import Vocabulary


def with_screening_verdict(
    raw: DataFrame, profiles: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add `verdict`: `accepted`, or the rejection reason if the row looks like a navigation item or a foreign posting."""
    source_settings = broadcast_if_small(
        profiles.select("source_name", "strict_location")
    )
    verdict_expr = verdict(
        col("_title"), col("_location"), col("strict_location"), vocabulary
    )
    return (
        raw.join(source_settings, "source_name", "left")
        .withColumns(
            {
                "_title": normalize_whitespace("job_title"),
                "_location": clean_text("location", COUNTRY),
            }
        )
        .select(*raw.columns, verdict_expr.alias("verdict"))
    )


def with_salary_phrase(raw: DataFrame) -> DataFrame:
    """Add `salary_phrase`, the salary text extracted from the job description."""
    normalized = raw.withColumn(
        "salary_phrase", normalize_long_text_whitespace("job_description")
    )
    return normalized.withColumn(
        "salary_phrase", extract_salary_phrase(col("salary_phrase"))
    )


def with_provisional_labels(raw: DataFrame) -> DataFrame:
    """Infer `employment_type` and `experience_level` from the title and description, overwriting existing labels."""
    text = lower(
        concat_ws(
            " ",
            normalize_whitespace("job_title"),
            normalize_long_text_whitespace("job_description"),
        )
    )
    return (
        raw.withColumn("_text", text)
        .withColumns(infer_provisional_labels(col("_text")))
        .drop("_text")
    )


def evaluate_batch_quality(
    raw: DataFrame,
    by: Sequence[str] = ("run_date", "source_name"),
    gate: QualityGate = QualityGate(),
) -> DataFrame:
    """Count each batch's total rows and rows that look like real postings, and check them against the quality gate."""
    counts = raw.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(has_company_or_salary(col("company_name"), col("salary"))).alias(
            "informative_count"
        ),
        count_if(is_detail_link(col("source_url"))).alias("detail_count"),
    )
    return counts.withColumn(
        "passed",
        gate.passes(counts.row_count, counts.informative_count, counts.detail_count),
    )


def cap_per_source(
    raw: DataFrame, profiles: DataFrame, cap: int = POSTINGS_PER_FETCH
) -> DataFrame:
    """Keep the first `cap` rows per run for each source in `profiles`, numbered within the source and within the run.

    The limit is also applied before the shuffle, and the second window processes at most `cap` rows per profile.
    """
    source_window = Window.partitionBy("run_date", "source_name").orderBy("ingest_seq")
    run_window = Window.partitionBy("run_date").orderBy(
        "source_rank", "source_name", "ingest_seq"
    )
    return (
        raw.withColumn("source_position", row_number().over(source_window))
        .filter(col("source_position") <= cap)
        .join(
            broadcast_if_small(profiles.select("source_name", "source_rank")),
            "source_name",
        )
        .withColumn("run_position", row_number().over(run_window))
        .drop("source_rank")
    )
