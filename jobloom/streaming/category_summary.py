"""Maintain the category summary incrementally, so that cost scales with the changes rather than the job count.

Counts and sums are additive, but distinct counts are not. The `category_members` table therefore logs job count
deltas per category for each company and location. A distinct count changes when such a total leaves or reaches 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, signum, struct, when

from jobloom.functions.means import safe_mean
from jobloom.schemas import EXPORTS
from jobloom.sources.snapshots import Snapshot
from jobloom.streaming.batches import filter_by_batch_keys

_DISTINCT_COUNT_COLUMNS = {
    "company_count": "company_name",
    "location_count": "location",
}


def read_category_summary(snapshot: Snapshot) -> DataFrame:
    """Return the category summary as of the snapshot's latest micro-batch."""
    return snapshot["category_summary"].select(*EXPORTS["category_summary"].names)


def compute_summary_deltas(jobs_df: DataFrame, sign: int) -> DataFrame:
    """Return each job's delta to its category's aggregates. Use a `sign` of 1 to add jobs and -1 to retract them."""
    return jobs_df.select(
        "job_category",
        *_DISTINCT_COUNT_COLUMNS.values(),
        lit(sign).alias("job_count"),
        (isnotnull("salary_avg").cast("int") * sign).alias("salaried_jobs"),
        (col("salary_avg") * sign).alias("salary_sum"),
    )


def apply_summary_deltas(snapshot: Snapshot, deltas_df: DataFrame) -> None:
    """Merge deltas from `compute_summary_deltas` into the snapshot's category summary."""
    combined_df = deltas_df.unionByName(
        _log_membership_changes(snapshot, deltas_df), allowMissingColumns=True
    )
    if "category_summary" in snapshot:
        combined_df = combined_df.unionByName(
            snapshot["category_summary"], allowMissingColumns=True
        )
    totals_df = combined_df.groupBy("job_category").agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("job_count", *_DISTINCT_COUNT_COLUMNS, "salaried_jobs")
        ),
        F.sum("salary_sum").cast("decimal(28,2)").alias("salary_sum"),
        safe_mean(F.sum("salary_sum"), F.sum("salaried_jobs")).alias(
            "average_salary_usd"
        ),
    )
    snapshot.replace("category_summary", totals_df.filter(col("job_count") > 0))


def compact_membership_log(snapshot: Snapshot) -> None:
    """Compact the log to one row per active member, so that it does not grow with the number of micro-batches."""
    totals_df = (
        snapshot["category_members"].groupBy("member").agg(F.sum("jobs").alias("jobs"))
    )
    snapshot.replace("category_members", totals_df.filter(col("jobs") != 0))


def _log_membership_changes(snapshot: Snapshot, deltas_df: DataFrame) -> DataFrame:
    """Log job count deltas per company and location, and return +1 or -1 for each that entered or left a category."""
    member_deltas_df = (
        deltas_df.unpivot(
            ["job_category", "job_count"],
            list(_DISTINCT_COUNT_COLUMNS.values()),
            "attribute",
            "value",
        )
        .filter(isnotnull("value"))
        .groupBy(struct("job_category", "attribute", "value").alias("member"))
        .agg(F.sum("job_count").alias("jobs"))
        .filter(col("jobs") != 0)
    )
    appended_df = snapshot.append("category_members", member_deltas_df)
    history_df = filter_by_batch_keys(
        snapshot["category_members"], appended_df, "member"
    )
    current_total = F.sum("jobs")
    transitions_df = (
        history_df.unionByName(
            appended_df.withColumnRenamed("jobs", "gained"), allowMissingColumns=True
        )
        .groupBy("member")
        .agg(
            (signum(current_total) - signum(current_total - F.sum("gained")))
            .cast("int")
            .alias("move")
        )
    )
    count_deltas = {
        name: when(col("member.attribute") == attribute, transitions_df.move)
        for name, attribute in _DISTINCT_COUNT_COLUMNS.items()
    }
    return transitions_df.withColumns(count_deltas).select(
        "member.job_category", *count_deltas
    )
