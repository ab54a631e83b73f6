"""Tests comparing sketch estimates with exact results, and exact medians with `statistics.median`."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql.functions import col, when

from jobloom import schemas
from jobloom.operators import pay, sketches
from jobloom.queries import reports
from tests.support import (
    create_df,
    raw_jobs,
    to_dicts,
    run_sql,
    read_input_rows,
    to_sorted_tuples,
)


def assert_reach_estimates(estimates_df, raw_rows):
    groups = defaultdict(list)
    for row in raw_rows:
        source = " ".join((row["source_name"] or "").split()) or "Unknown"
        run_date = row["run_date"]
        for key in (
            ("source_run", source, run_date),
            ("source", source, None),
            ("run", None, run_date),
            ("all", None, None),
        ):
            groups[key].append(row)
    actual = {row[:3]: row[3:] for row in to_sorted_tuples(estimates_df)}
    assert actual.keys() == groups.keys()
    for key, (row_count, *distinct_counts) in actual.items():
        assert row_count == len(groups[key])
        for estimate, column in zip(
            distinct_counts, ("job_id", "company_name"), strict=True
        ):
            exact = len({row[column] for row in groups[key] if row[column]})
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_distinct_counts_on_stored_crawl(spark, data_dir):
    assert_reach_estimates(
        reports.approx_crawl_reach(spark, data_dir),
        read_input_rows(data_dir, "raw_jobs"),
    )


def test_approx_distinct_counts_with_high_cardinality_and_missing_values(spark):
    rows = [
        {"source_name": "AB"[n % 2], "job_id": str(n // 3), "company_name": str(n)}
        for n in range(120_000)
    ]
    raw_df = raw_jobs(spark, [*rows, {"job_id": "", "company_name": None}])
    assert_reach_estimates(
        sketches.estimate_distinct_counts(sketches.build_hll_sketches(raw_df)),
        to_dicts(raw_df),
    )


def assert_heavy_hitters(estimates_df, names):
    counts = Counter(name for name in names if name not in (None, "Not specified"))
    total = counts.total()
    actual = to_sorted_tuples(estimates_df)
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= {
        name for name, *_ in actual
    }
    for name, estimate, total_rows in actual:
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total
        assert total_rows == total


def test_frequent_employers_on_stored_crawl(spark, data_dir):
    names = run_sql("normalize_text", data_dir)["company_name"].to_pylist()
    assert_heavy_hitters(reports.approx_heavy_employers(spark, data_dir), names)


def test_frequent_employers_when_cardinality_exceeds_sketch_capacity(
    spark, many_partitions
):
    bucket = col("id") % 10_000
    name = (
        when(bucket < 3000, "Big")
        .when(bucket < 3050, "Just in")
        .when(bucket < 3089, "Just out")
    )
    raw_df = spark.range(300_000, numPartitions=5).select(
        name.otherwise(col("id").cast("string")).alias("company_name")
    )
    assert_heavy_hitters(
        sketches.find_frequent_employers(raw_df),
        raw_df.toArrow()["company_name"].to_pylist(),
    )


def group_salaries(jobs):
    groups = defaultdict(list)
    for job in jobs:
        if job["salary_avg"] is not None:
            groups[job["job_category"], job["experience_level"]].append(
                job["salary_avg"]
            )
    return {group: sorted(salaries) for group, salaries in groups.items()}


def generate_jobs():
    """Generate groups of 1 to 39 jobs plus two large groups, with duplicate, negative and very large salaries."""
    rng = random.Random(6)
    sizes = {(str(size), None): size for size in range(1, 40)} | {
        (None, "Mid level"): 30_000,
        (None, None): 30_001,
    }
    return [
        {
            "job_category": category,
            "experience_level": level,
            "salary_avg": Decimal(cents) / 100,
        }
        for (category, level), size in sizes.items()
        for cents in (
            rng.randint(-3, 9) * 10 ** rng.randint(0, 11) + rng.randint(0, 50)
            for _ in range(size)
        )
    ]


def assert_quantiles(estimates_df, jobs):
    groups = group_salaries(jobs)
    actual = {row[:2]: row[2:] for row in to_sorted_tuples(estimates_df)}
    assert actual.keys() == groups.keys()
    for group, (n, *quantiles) in actual.items():
        assert n == len(groups[group])
        for percent, estimate in zip(pay.PERCENTILES, quantiles, strict=True):
            min_rank = max(1, (percent - 1) * n // 100)
            max_rank = math.ceil((percent + 1) * n / 100)
            assert estimate in map(float, groups[group][min_rank - 1 : max_rank])


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    assert_quantiles(
        reports.approx_salary_quantiles(spark, data_dir),
        read_input_rows(data_dir, "stored_jobs"),
    )
    jobs = generate_jobs()
    assert_quantiles(
        pay.estimate_salary_quantiles(
            create_df(spark, schemas.STORED_JOBS, jobs).repartition(7)
        ),
        jobs,
    )


def test_medians_are_exact_across_salary_buckets(spark, many_partitions):
    jobs = generate_jobs()
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            pay.compute_median_salaries(create_df(spark, schemas.STORED_JOBS, jobs))
        )
    }
    groups = group_salaries(jobs)
    assert actual == {
        group: (len(values), statistics.median(values))
        for group, values in groups.items()
    }
