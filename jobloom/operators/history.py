"""Track the version history of job postings across daily crawls, which deduplication would discard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    equal_null,
    isnull,
    lag,
    lead,
    row_number,
    size,
    when,
)

from jobloom.distribute import get_first_row_per_key
from jobloom.operators.cleaning import (
    with_duplicate_key,
    with_job_id,
    with_salary_range,
    with_normalized_text,
)
from jobloom.vocabulary import Vocabulary

TRACKED_COLUMNS = ("job_title", "company_name", "location", "salary_min", "salary_max")


def build_posting_history(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build an SCD Type 2 history of each job's cleaned title, company, location and salary.

    Only the first record per job ID and run is used, so a window has at most one row per day, even for skewed IDs.
    Days without a record do not close a version, and reverting to earlier values starts a new one. `valid_to` is the
    start date of the next version, and `changed_columns` lists the columns that differ from the previous version.
    """
    daily_records = get_first_row_per_key(
        with_job_id(raw), ["job_id", "run_date"], "ingest_seq"
    )
    cleaned = with_salary_range(
        with_normalized_text(with_duplicate_key(daily_records, vocabulary))
    )

    job_window = Window.partitionBy("job_id").orderBy("run_date")
    change_exprs = (
        when(~equal_null(name, lag(name).over(job_window)), name)
        for name in sorted(TRACKED_COLUMNS)
    )
    is_first = isnull("day_before")
    version_starts = (
        cleaned.select("job_id", "run_date", *TRACKED_COLUMNS)
        .withColumns(
            {
                "changed_columns": array(*change_exprs),
                "day_before": lag("run_date").over(job_window),
                "last_day": F.max("run_date").over(Window.partitionBy("job_id")),
            }
        )
        .withColumn(
            "changed_columns",
            when(is_first, array()).otherwise(array_compact("changed_columns")),
        )
        .filter(is_first | (size("changed_columns") > 0))
    )
    return version_starts.select(
        "job_id",
        row_number().over(job_window).alias("version_no"),
        col("run_date").alias("valid_from"),
        lead("run_date").over(job_window).alias("valid_to"),
        coalesce(lead("day_before").over(job_window), "last_day").alias("last_seen"),
        *TRACKED_COLUMNS,
        "changed_columns",
    )
