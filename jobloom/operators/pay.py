"""Salary distributions within peer groups, using statistics that are robust to misparsed amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    isnotnull,
    percentile_approx,
    when,
)

from jobloom.distribute import broadcast_if_measured_small, join_null_safe
from jobloom.storage import materialize

PEER_GROUP_COLUMNS = ("job_category", "experience_level")
PERCENTILES = (10, 25, 50, 75, 90)

# Stored amounts have 12 digits of precision. This width gives at most a million distinct amounts per bucket and a
# million buckets on either side of zero, regardless of the number of jobs.
_BUCKET_WIDTH = 10_000


def estimate_salary_quantiles(
    jobs: DataFrame, by: Sequence[str] = PEER_GROUP_COLUMNS, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate salary percentiles per group, with a relative rank error of at most 1 / `accuracy`."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx(
        col("salary_avg").cast("double"), probabilities, accuracy
    )
    return (
        jobs.filter(isnotnull("salary_avg"))
        .groupBy(*by)
        .agg(count("*").alias("salaried_jobs"), estimates.alias("estimates"))
        .select(
            *by,
            "salaried_jobs",
            *(get("estimates", i).alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
        )
    )


def compute_median_salaries(
    jobs: DataFrame, by: Sequence[str] = PEER_GROUP_COLUMNS
) -> DataFrame:
    """Compute each group's exact `peer_median` and `peer_count` without moving all its salaries to one partition.

    Jobs are counted per salary, and the counts are rolled up into buckets. Cumulative counts locate the one or two
    buckets that contain the median, and only the salaries in those buckets are sorted.
    """
    job_count = col("jobs")
    cumulative_count = col("jobs_so_far")
    # The median positions are n / 2 and n / 2 + 1 for even n, and (n + 1) / 2 for odd n.
    contains_median = (cumulative_count * 2 >= col("peer_count")) & (
        (cumulative_count - job_count) * 2 <= col("peer_count")
    )
    group_window = Window.partitionBy(*by)

    salary_counts = (
        jobs.filter(isnotnull("salary_avg"))
        .groupBy(*by, "salary_avg")
        .agg(count("*").alias("jobs"))
        .withColumn("band", floor(col("salary_avg") / _BUCKET_WIDTH))
    )
    median_buckets = (
        salary_counts.groupBy(*by, "band")
        .agg(F.sum("jobs").alias("jobs"))
        .withColumn("peer_count", F.sum("jobs").over(group_window))
        .withColumn("jobs_so_far", F.sum("jobs").over(group_window.orderBy("band")))
        .filter(contains_median)
        .select(
            *by,
            "band",
            "peer_count",
            (cumulative_count - job_count).alias("jobs_before"),
        )
    )
    bucket_window = Window.partitionBy(*by, "band").orderBy("salary_avg")
    return (
        join_null_safe(salary_counts, median_buckets, [*by, "band"])
        .withColumn(
            "jobs_so_far", col("jobs_before") + F.sum("jobs").over(bucket_window)
        )
        .filter(contains_median)
        .groupBy(*by, "peer_count")
        .agg(((F.min("salary_avg") + F.max("salary_avg")) / 2).alias("peer_median"))
    )


def find_salary_outliers(
    jobs: DataFrame,
    by: Sequence[str] = PEER_GROUP_COLUMNS,
    factor: int = 4,
    min_peers: int = 3,
) -> DataFrame:
    """Return jobs with a salary above `factor` times, or below 1 / `factor` of, their peer group's median."""
    salary = col("salary_avg")
    median = col("peer_median")
    direction = when(salary > median * factor, "high").when(
        salary * factor < median, "low"
    )
    jobs_with_salary = jobs.filter(salary.isNotNull()).select(
        "job_id", *by, "salary", "salary_avg"
    )
    medians = materialize(
        compute_median_salaries(jobs, by).filter(col("peer_count") >= min_peers)
    )
    return (
        join_null_safe(jobs_with_salary, broadcast_if_measured_small(medians), by)
        .withColumns({"peer_median": median.cast("double"), "direction": direction})
        .filter(isnotnull("direction"))
    )
