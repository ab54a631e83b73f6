"""Rank companies, skills, categories, locations and sources. Ties are broken by name, so ranks are deterministic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    row_number,
    try_divide,
    try_element_at,
    when,
)

from jobloom.distribute import with_rank
from jobloom.functions.labels import ENTRY_LEVEL
from jobloom.functions.means import exact_mean
from jobloom.functions.text import nested_literal
from jobloom.model import Model
from jobloom.operators.summaries import (
    average_salary,
    aggregate_grouping_sets,
    job_count,
)

# Maximum number of items per section of the exploration report. Sections not listed here are unlimited.
EXPLORATION_LIMITS = {"category": 12, "location": 10, "skill": 15}


def compute_market_share(jobs: DataFrame) -> Column:
    """Return `job_count` as a fraction of all jobs."""
    return (col("job_count") / jobs.agg(count("*")).scalar()).alias("market_share")


def get_top_companies(jobs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` companies by job count."""
    order_by = [desc("job_count"), "company_name"]
    top_companies = (
        _aggregate_jobs_and_salary(jobs, "company_name").orderBy(*order_by).limit(limit)
    )
    return top_companies.select(
        row_number().over(Window.orderBy(*order_by)).alias("company_rank"), "*"
    )


def rank_locations(jobs: DataFrame) -> DataFrame:
    """Rank all locations by job count, then by average salary."""
    order_by = [desc("job_count"), desc_nulls_last("average_salary_usd"), "location"]
    return with_rank(
        _aggregate_jobs_and_salary(jobs, "location"), "location_rank", order_by
    )


def rank_sources_by_salary_coverage(jobs: DataFrame) -> DataFrame:
    """Rank all sources by the fraction of their jobs that have a numeric salary."""
    source_stats = (
        jobs.filter(isnotnull("source_name"))
        .groupBy("source_name")
        .agg(job_count(), count("salary_avg").alias("jobs_with_salary"))
        .withColumn("salary_coverage", col("jobs_with_salary") / col("job_count"))
    )
    return with_rank(
        source_stats,
        "usefulness_rank",
        [desc("salary_coverage"), desc("job_count"), "source_name"],
    )


def rank_entry_level_categories(jobs: DataFrame) -> DataFrame:
    """Rank all categories by their number of entry-level jobs."""
    is_entry_level = col("experience_level") == ENTRY_LEVEL
    category_stats = (
        jobs.filter(isnotnull("job_category"))
        .groupBy("job_category")
        .agg(
            job_count(),
            count_if(is_entry_level).alias("entry_level_jobs"),
            (count_if(is_entry_level) / count("*")).alias("entry_share"),
            exact_mean(jobs, where=is_entry_level).alias("entry_salary_usd"),
        )
    )
    return with_rank(
        category_stats,
        "category_rank",
        [desc("entry_level_jobs"), desc("entry_share"), "job_category"],
    )


def rank_skills_by_salary(model: Model, min_salaried_jobs: int = 10) -> DataFrame:
    """Rank skills by the average salary of their jobs and add its ratio to the market average."""
    market_mean = model.jobs.agg(exact_mean(model.jobs)).scalar()
    skill_stats = (
        model.links("salary_avg")
        .groupBy("skill")
        .agg(
            job_count(),
            count("salary_avg").alias("salaried_jobs"),
            average_salary(model.jobs),
        )
        .filter(col("salaried_jobs") >= min_salaried_jobs)
        .withColumn("market_ratio", try_divide("average_salary_usd", market_mean))
    )
    return with_rank(skill_stats, "skill_rank", [desc("average_salary_usd"), "skill"])


def build_exploration_report(
    model: Model, limits: Mapping[str, int] = EXPLORATION_LIMITS
) -> DataFrame:
    """Build a market overview: sources, categories, locations and skills by job count, and categories by salary."""
    sections = {
        "source": "source_name",
        "category": "job_category",
        "location": "location",
        "category_salary": "paid",
    }
    jobs = model.jobs.withColumn("paid", col("job_category"))
    skill_counts = aggregate_grouping_sets(
        model.named_pairs(), {"skill": "skill"}, job_count()
    )
    is_salary_section = col("section") == "category_salary"
    items = (
        aggregate_grouping_sets(jobs, sections, job_count(), average_salary(jobs))
        .unionByName(skill_counts, allowMissingColumns=True)
        .filter(isnotnull("item"))
        .withColumn(
            "average_salary_usd", when(is_salary_section, col("average_salary_usd"))
        )
    )
    order_by = [
        desc_nulls_last("average_salary_usd"),
        when(~is_salary_section, col("job_count")).desc(),
        "item",
    ]
    section_limit = try_element_at(nested_literal(limits, "map<string,int>"), "section")
    return (
        with_rank(items, "item_rank", order_by, within=["section"])
        .filter(section_limit.isNull() | (col("item_rank") <= section_limit))
        .select("section", "item", "item_rank", "job_count", "average_salary_usd")
    )


def _aggregate_jobs_and_salary(jobs: DataFrame, key: str) -> DataFrame:
    group_stats = (
        jobs.filter(isnotnull(key)).groupBy(key).agg(job_count(), average_salary(jobs))
    )
    return group_stats.select(
        key, "job_count", compute_market_share(jobs), "average_salary_usd"
    )
