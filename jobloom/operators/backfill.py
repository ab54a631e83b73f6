"""Opt-in backfill of synthetic postings for sources with too few rows, intended for testing dashboards."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    format_number,
    format_string,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    struct,
    upper,
    when,
)

from jobloom.distribute import (
    broadcast_if_measured_small,
    broadcast_if_small,
    with_row_number,
    get_num_partitions,
)
from jobloom.errors import ConfigurationError
from jobloom.functions.means import exact_mean
from jobloom.functions.text import to_ascii_digits
from jobloom.operators.collection import TARGET_ROWS
from jobloom.schemas import BACKFILLED_POSTINGS

ROWS_PER_CHUNK = 5_000

# Row i uses entry i * stride (modulo the size) of each template list, so consecutive rows differ in all three fields.
LIST_STRIDES = {"role": 17, "company": 37, "location": 29}
MAX_POSTING_AGE_DAYS = 45
MIN_SALARY = 150
MIN_SALARY_RANGE_WIDTH = 100


def source_shortfall(
    raw: DataFrame,
    profiles: DataFrame,
    target_rows: int = TARGET_ROWS,
    quota: int | None = None,
) -> DataFrame:
    """Compute how many rows each source needs to reach `quota`.

    The default quota is an even share of `target_rows` or of the total row count, whichever is larger.
    `start_index` is the index of a source's first synthetic row when all sources are concatenated in collection order.
    """
    counts = raw.groupBy("source_name").agg(count("*").alias("live_count"))
    target = greatest(counts.agg(F.sum("live_count")).scalar(), lit(target_rows))
    # These unpartitioned windows hold only one row per profile.
    source_window = Window.orderBy("source_rank", "source_name")
    source_count = count("*").over(
        source_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    live_count = col("live_count")
    shortfall = col("shortfall")
    return (
        profiles.join(counts, "source_name", "left")
        .select(
            "source_name",
            "source_rank",
            coalesce(live_count, lit(0)).alias("live_count"),
            target.alias("target"),
        )
        .withColumn(
            "quota",
            (
                ceil(col("target") / source_count)
                if quota is None
                else lit(quota).cast("long")
            ),
        )
        .withColumn("shortfall", greatest(col("quota") - live_count, lit(0)))
        .withColumn(
            "start_index",
            when(
                shortfall > 0,
                F.sum(live_count + shortfall).over(source_window) - shortfall + 1,
            ),
        )
        .drop("source_rank", "target")
    )


def generate_synthetic_postings(
    shortfalls: DataFrame, templates: DataFrame, as_of: date
) -> DataFrame:
    """Generate one deterministic `is_synthetic` posting per missing row reported by `source_shortfall`."""
    row_index = col("row_index")
    list_sizes = dict(
        templates.filter(col("list_name").isin(*LIST_STRIDES))
        .groupBy("list_name")
        .count()
        .collect()
    )
    entry_index = (
        row_number().over(Window.partitionBy("list_name").orderBy("template_id")) - 1
    )
    entries = templates.withColumn("pay", _extract_integers("base_salary")).select(
        "list_name", entry_index.alias("slot"), struct("*").alias("template")
    )

    rows = _explode_shortfalls(shortfalls)
    for name, stride in LIST_STRIDES.items():
        if name not in list_sizes:
            raise ConfigurationError(f"The templates have no '{name}' list")
        lookup = entries.filter(col("list_name") == name).select(
            "slot", col("template").alias(name)
        )
        rows = rows.withColumn("slot", row_index * stride % list_sizes[name]).join(
            broadcast_if_small(lookup), "slot"
        )

    return rows.select(
        row_index,
        format_string("SAMPLE-%s-%05d", "slug", row_index).alias("job_id"),
        "source_name",
        # Include the row index so synthetic postings with the same role and company are not deduplicated.
        concat(
            "role.entry", lit(" (sample "), row_index.cast("string"), lit(")")
        ).alias("job_title"),
        col("company.entry").alias("company_name"),
        col("location.entry").alias("location"),
        when(size("role.pay") >= 2, _jitter_salary_range(col("role.pay"), row_index))
        .otherwise(col("role.base_salary"))
        .alias("salary"),
        "role.employment_type",
        "role.experience_level",
        "role.job_category",
        concat_ws(
            " ", lit("Placeholder posting."), concat(lit("Works with: "), "role.tools")
        ).alias("job_description"),
        date_sub(lit(as_of), (row_index % MAX_POSTING_AGE_DAYS).cast("int")).alias(
            "date_posted"
        ),
        lit(True).alias("is_synthetic"),
    )


def backfill_raw_jobs(
    raw: DataFrame, shortfalls: DataFrame, templates: DataFrame, as_of: date
) -> DataFrame:
    """Append synthetic postings to the raw rows, ordered last so that deduplication always prefers a real row."""
    synthetic_rows = generate_synthetic_postings(
        shortfalls, templates, as_of
    ).withColumn("run_date", lit(as_of))
    combined = _union_synthetic_rows(raw, synthetic_rows)
    return combined.withColumn(
        "ingest_seq", struct("is_synthetic", "ingest_seq", "row_index")
    ).drop("row_index")


def backfill_page_postings(
    postings: DataFrame,
    shortfalls: DataFrame,
    profiles: DataFrame,
    templates: DataFrame,
    as_of: date,
) -> DataFrame:
    """Append synthetic postings and assign a 1-based `row_index`, ordered by source with real postings first."""
    preceding_window = Window.orderBy("source_rank", "source_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offset = coalesce(
        F.sum(col("live_count") + col("shortfall")).over(preceding_window), lit(0)
    )
    offsets = shortfalls.join(profiles, "source_name").select(
        "source_name", "source_rank", row_offset.alias("before")
    )

    real_rows = with_row_number(
        postings.drop("source_rank"),
        "position",
        ["page_id", "card_pos"],
        within=["source_name"],
    )
    return (
        _union_synthetic_rows(
            real_rows, generate_synthetic_postings(shortfalls, templates, as_of)
        )
        .join(broadcast_if_measured_small(offsets), "source_name")
        .withColumn("row_index", coalesce("row_index", col("before") + col("position")))
        .select(*BACKFILLED_POSTINGS.names)
    )


def build_source_report(shortfalls: DataFrame, page_report: DataFrame) -> DataFrame:
    """Report each source's real and synthetic posting counts, failed page count and one sample failure reason."""
    error = coalesce(
        "parse_error",
        when(col("outcome") == "failed", coalesce("fetch_error", "outcome")),
    )
    reason = coalesce(F.min("parse_error"), F.min(error)).alias("reason")
    failures = page_report.groupBy("source_name").agg(
        count(error).alias("failed_pages"), reason
    )
    counts = col("live_count").alias("real_postings"), col("shortfall").alias(
        "placeholders"
    )
    return (
        shortfalls.select("source_name", "quota", *counts)
        .join(failures, "source_name", "left")
        .fillna(0)
    )


def summarize_synthetic_jobs(jobs: DataFrame) -> DataFrame:
    """Count real and synthetic jobs per source using `is_synthetic`, and average the salary of the real ones."""
    is_real = ~col("is_synthetic")
    return jobs.groupBy("source_name").agg(
        count_if(is_real).alias("real_jobs"),
        count_if(~is_real).alias("placeholder_jobs"),
        exact_mean(jobs, where=is_real).alias("real_salary_usd"),
    )


def _union_synthetic_rows(real_rows: DataFrame, synthetic_rows: DataFrame) -> DataFrame:
    synthetic_raw = synthetic_rows.withColumn(
        "date_posted", col("date_posted").cast("string")
    )
    return real_rows.withColumn("is_synthetic", lit(False)).unionByName(
        synthetic_raw, allowMissingColumns=True
    )


def _explode_shortfalls(shortfalls: DataFrame) -> DataFrame:
    """Explode shortfalls into chunks, repartition, then explode into rows, so no task generates an entire source."""
    slug = btrim(regexp_replace(upper("source_name"), "[^A-Z0-9]+", "-"), lit("-"))
    start_index = col("start_index")
    last_index = col("last_index")
    return (
        shortfalls.filter(col("shortfall") > 0)
        .withColumns({"slug": slug, "last_index": start_index + col("shortfall") - 1})
        .withColumn(
            "start_index",
            explode(sequence(start_index, last_index, lit(ROWS_PER_CHUNK))),
        )
        .repartition(get_num_partitions(shortfalls.sparkSession))
        .withColumn(
            "row_index",
            explode(
                sequence(
                    start_index, least(start_index + ROWS_PER_CHUNK - 1, last_index)
                )
            ),
        )
        .select("source_name", "slug", "row_index")
    )


def _extract_integers(col_name: str) -> Column:
    digits = regexp_extract_all(
        replace(to_ascii_digits(col(col_name)), lit(",")), lit(r"\d+"), 0
    )
    return digits.try_cast("array<decimal(28,0)>")


def _jitter_salary_range(base_range: Column, row_index: Column) -> Column:
    """Scale the template's salary range to between 84% and 118%, rounded to the nearest ten."""
    percent = (84 + row_index * 11 % 35).cast("decimal(3,0)")
    low, high = (
        bround(get(base_range, position) * percent / 100, -1) for position in (0, 1)
    )
    low = greatest(low, lit(MIN_SALARY))
    high = greatest(high, low + MIN_SALARY_RANGE_WIDTH)
    return concat(
        lit("$"),
        format_number(low, 0),
        lit(" - $"),
        format_number(high, 0),
        lit(" per month"),
    )
