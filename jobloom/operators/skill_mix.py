"""Skill demand across categories, skill co-occurrence and frequent skill sets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    size,
    sort_array,
)

from jobloom.functions.means import safe_mean
from jobloom.functions.skills import SKILL_SEPARATOR
from jobloom.model import Model
from jobloom.operators.breakdowns import skills_by
from jobloom.operators.rankings import compute_market_share
from jobloom.operators.sets import aggregate_cooccurrences
from jobloom.operators.summaries import job_count
from jobloom.storage import materialize


def find_common_requirements(model: Model, min_percent: int = 10) -> DataFrame:
    """For each skill, count the categories in which at least `min_percent` percent of the jobs require it.

    A skill is flagged `is_common` if it meets that threshold in at least half of all categories.
    """
    meets_threshold = isnotnull("job_category") & (
        col("job_count") * 100 >= col("group_jobs") * min_percent
    )
    category_count = col("category_count")
    total_categories = model.jobs.agg(count_distinct("job_category")).scalar()
    return (
        skills_by(model, "job_category")
        .groupBy("skill")
        .agg(
            F.sum("job_count").alias("job_count"),
            count_if(meets_threshold).alias("category_count"),
        )
        .select(
            "skill",
            "job_count",
            compute_market_share(model.jobs),
            category_count,
            ((category_count > 0) & (category_count * 2 >= total_categories)).alias(
                "is_common"
            ),
        )
    )


def compute_skill_cooccurrence(model: Model) -> DataFrame:
    """Return the job count, lift and mean salary for each pair of co-occurring skills."""
    distinct_sets = (
        _collect_skill_sets(model, "salary_avg")
        .groupBy("skills")
        .agg(
            job_count(),
            F.sum("salary_avg").alias("salary_sum"),
            count("salary_avg").alias("salaried_jobs"),
        )
    )
    pairs = aggregate_cooccurrences(
        distinct_sets, "skills", "job_count", "salary_sum", "salaried_jobs"
    )
    total_jobs = model.jobs.agg(count("*").cast("double")).scalar()
    return pairs.select(
        col("a").alias("skill_a"),
        col("b").alias("skill_b"),
        "job_count",
        (
            total_jobs
            * pairs.job_count
            / (pairs.job_count_a.cast("double") * pairs.job_count_b)
        ).alias("lift"),
        safe_mean(pairs.salary_sum, pairs.salaried_jobs).alias("average_salary_usd"),
    )


def find_frequent_skill_sets(
    model: Model, min_jobs: int = 5, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find the sets of two or more skills that meet both `min_jobs` and `min_share`, using parallel FP-growth."""
    total_jobs = model.jobs.count()
    baskets = materialize(_collect_skill_sets(model).select("skills"))
    min_count = max(min_jobs, math.ceil(total_jobs * min_share))
    # Subtract 0.5 so that rounding cannot drop a borderline itemset when the support is converted back to a count.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(itemsCol="skills", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), SKILL_SEPARATOR).alias("skill_set"),
        size("items").alias("set_size"),
        col("freq").alias("job_count"),
        (col("freq") / total_jobs).alias("job_share"),
    )


def _collect_skill_sets(model: Model, *job_columns: str) -> DataFrame:
    """Return the sorted skill names and `job_columns` for each job with at least one skill."""
    skill_sets = model.skill_names_by_job().select(
        "job_id", sort_array("skill_names").alias("skills")
    )
    return skill_sets.join(model.jobs.select("job_id", *job_columns), "job_id")
