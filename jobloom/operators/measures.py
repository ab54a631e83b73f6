"""Compute the twelve dashboard measures for arbitrary groupings and filters.

Filters propagate in one direction, from jobs and skills to the job-skill pairs. A skill filter therefore affects
the two link measures but never job counts or salaries. Duplicate pairs count as a single link.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    size,
    try_divide,
    when,
)

from jobloom.distribute import broadcast_if_small, join_null_safe, cross_join_axes
from jobloom.functions.labels import ENTRY_LEVEL, SENIOR_LEVEL
from jobloom.functions.means import exact_mean, safe_mean
from jobloom.functions.text import default_if_empty
from jobloom.model import Model, deduplicate_pairs

LEVEL_COLUMN = "experience_level"
_LEVEL_MEASURES = {"entry_level_jobs": ENTRY_LEVEL, "senior_level_jobs": SENIOR_LEVEL}


def evaluate_measures(
    model: Model,
    by: Sequence[str] = (),
    job_filter: Column | None = None,
    skill_filter: Column | None = None,
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the measures for each group of jobs, or a single total row if `by` is empty.

    The two seniority measures apply their own level filter, so they ignore both `levels` and grouping by
    `experience_level`. Orphan pairs (with no matching job) count only when jobs are neither filtered nor grouped.
    """
    if levels is not None:
        level_filter = col(LEVEL_COLUMN).isin(*levels)
        filtered = evaluate_measures(
            model,
            by,
            level_filter if job_filter is None else job_filter & level_filter,
            skill_filter,
        )
        seniority = evaluate_measures(model, by, job_filter).select(
            *by, *_LEVEL_MEASURES
        )
        if not by:
            return filtered.withColumns(
                {name: seniority.select(name).scalar() for name in _LEVEL_MEASURES}
            )
        return join_null_safe(filtered.drop(*_LEVEL_MEASURES), seniority, by).select(
            *filtered.columns
        )

    jobs = model.jobs if job_filter is None else model.jobs.filter(job_filter)
    pairs = model.pairs
    if skill_filter is not None:
        pairs = pairs.join(
            broadcast_if_small(model.skills.filter(skill_filter)),
            "skill_id",
            "left_semi",
        )
    is_grand_total = not by and job_filter is None
    measures = _aggregate_measures(
        jobs, _cells(jobs, pairs, by, keep_orphans=is_grand_total), by
    )
    return _sum_across_levels(measures, by) if LEVEL_COLUMN in by else measures


def evaluate_measures_with_subtotals(
    model: Model, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the measures over a cube of the dimensions. `slice_by` identifies each row's grouping set."""
    measures = _aggregate_measures(
        model.jobs,
        _cells(model.jobs, model.pairs, dimensions),
        dimensions,
        subtotals=True,
    )
    return (
        _sum_across_levels(measures, ["slice_by", *dimensions])
        if LEVEL_COLUMN in dimensions
        else measures
    )


def evaluate_measures_by_skill(model: Model, by: str, job_filter: Column) -> DataFrame:
    """Build a job group by skill matrix. Job count and salary are per group; link counts are per group and skill."""
    jobs = model.jobs.filter(job_filter)
    group_stats = jobs.groupBy(by).agg(
        count("*").alias("total_jobs"), exact_mean(jobs).alias("average_salary_usd")
    )
    link_measures = {
        "total_job_skill_links": count("*"),
        "top_skill_job_count": count("*"),
    }
    link_counts = (
        deduplicate_pairs(model.pairs)
        .join(jobs, "job_id")
        .groupBy(by, "skill_id")
        .agg(*(measure.alias(name) for name, measure in link_measures.items()))
    )
    matrix = join_null_safe(
        cross_join_axes(group_stats, model.skills),
        link_counts,
        [by, "skill_id"],
        "left",
    )
    return matrix.fillna(0, list(link_measures)).select(
        by, "skill_name", *group_stats.columns[1:], *link_measures
    )


def _cells(
    jobs: DataFrame, pairs: DataFrame, by: Sequence[str], keep_orphans: bool = False
) -> DataFrame:
    """Pre-aggregate additive totals by group, location and source, so the cube expands a few rows instead of all jobs.

    Pairs are aggregated per job before the join to avoid fan-out, which would overweight jobs with many skills.
    """
    link_counts = pairs.groupBy("job_id").agg(
        size(collect_set("skill_id")).alias("links")
    )
    jobs = jobs.withColumn("is_job", lit(True))
    combined = (
        jobs.unionByName(link_counts, allowMissingColumns=True)
        if keep_orphans
        else jobs.join(link_counts, "job_id", "left")
    )
    return combined.groupBy(
        *by, col("location").alias("_place"), col("source_name").alias("_board")
    ).agg(
        count("is_job").alias("total_jobs"),
        F.sum("salary_avg").alias("salary_sum"),
        count("salary_avg").alias("jobs_with_salary"),
        *(
            count_if(col(LEVEL_COLUMN) == level).alias(name)
            for name, level in _LEVEL_MEASURES.items()
        ),
        F.sum("links").alias("total_job_skill_links"),
        count("links").alias("top_skill_job_count"),
    )


def _aggregate_measures(
    jobs: DataFrame, cells: DataFrame, by: Sequence[str], subtotals: bool = False
) -> DataFrame:
    """Roll up `_cells` into the final measures. Companies are counted separately because of their high cardinality."""
    grouped_dimensions = (when(grouping(name) == 0, name) for name in by)
    labels = (
        {"slice_by": default_if_empty(concat_ws(",", *grouped_dimensions), "all")}
        if subtotals
        else {}
    )

    def aggregate(df: DataFrame, **aggregates: Column) -> DataFrame:
        grouped = df.cube(*by) if subtotals else df.groupBy(*by)
        return grouped.agg(
            *(expr.alias(name) for name, expr in (labels | aggregates).items())
        )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    sums = {name: F.sum(name) for name in cells.drop(*by, "_place", "_board").columns}
    distinct_counts = {
        "total_locations": count_distinct("_place"),
        "total_sources": count_distinct("_board"),
    }
    cell_totals = aggregate(cells, **sums, **distinct_counts)
    companies = jobs.select(*by, col("company_name").alias("_employer")).distinct()
    company_counts = aggregate(companies, total_companies=count_distinct("_employer"))
    return (
        cell_totals.unionByName(company_counts, allowMissingColumns=True)
        .groupBy(*labels, *by)
        .agg(
            *map(
                sum_or_zero,
                ("total_jobs", "total_companies", "total_locations", "total_sources"),
            ),
            safe_mean(F.sum("salary_sum"), F.sum("jobs_with_salary")).alias(
                "average_salary_usd"
            ),
            sum_or_zero("jobs_with_salary"),
            try_divide(F.sum("jobs_with_salary"), F.sum("total_jobs")).alias(
                "salary_coverage"
            ),
            try_divide(F.sum("total_jobs"), F.sum("total_companies")).alias(
                "jobs_per_company"
            ),
            *map(
                sum_or_zero,
                (*_LEVEL_MEASURES, "total_job_skill_links", "top_skill_job_count"),
            ),
        )
    )


def _sum_across_levels(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    all_levels_window = Window.partitionBy(
        *(key for key in keys if key != LEVEL_COLUMN)
    )
    return measures.withColumns(
        {name: F.sum(name).over(all_levels_window) for name in _LEVEL_MEASURES}
    )
