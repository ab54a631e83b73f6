"""The six market summaries, which together with the model's three tables make up the nine output tables.

The functions accept either stored or cleaned jobs. Distinct counts are exact; Spark shuffles them by both group
key and value, so a dominant employer or location does not skew a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, grouping, when

from jobloom.distribute import broadcast_if_measured_small, with_row_number
from jobloom.functions.means import exact_mean
from jobloom.model import Model
from jobloom.schemas import SALARY_COLUMNS

# Summaries that need only the jobs table: name -> (group key, {distinct count alias: counted column}).
JOB_SUMMARIES = {
    "location_summary": ("location", {"company_count": "company_name"}),
    "source_summary": (
        "source_name",
        {"company_count": "company_name", "category_count": "job_category"},
    ),
    "category_summary": (
        "job_category",
        {"company_count": "company_name", "location_count": "location"},
    ),
    "company_hiring_summary": (
        "company_name",
        {"unique_locations": "location", "unique_categories": "job_category"},
    ),
}
SALARY_GROUPINGS = ("job_title", "job_category", "location")
SALARY_MEANS = {
    "salary_min_avg": "salary_min",
    "salary_max_avg": "salary_max",
    "salary_avg": "salary_avg",
}


def build_job_summary(jobs: DataFrame, name: str) -> DataFrame:
    """Build one of `JOB_SUMMARIES`, with the job count, distinct counts and mean salary per group key."""
    group_key, distinct_cols = JOB_SUMMARIES[name]
    return _aggregate_jobs(jobs, group_key, **distinct_cols)


def build_market_overview(jobs: DataFrame) -> DataFrame:
    """Return the market-wide totals and mean salary as a single row."""
    distinct_cols = {
        "total_sources": "source_name",
        "total_companies": "company_name",
        "total_locations": "location",
        "total_categories": "job_category",
    }
    return _aggregate_jobs(jobs, **distinct_cols).withColumnRenamed(
        "job_count", "total_jobs"
    )


def build_skill_demand_summary(named_pairs: DataFrame) -> DataFrame:
    """Count jobs per skill from distinct `(job_id, skill)` pairs, assigning `skill_id` by name in code point order."""
    return with_row_number(
        named_pairs.groupBy("skill").agg(job_count()), "skill_id", ["skill"]
    )


def with_export_ids(named_pairs: DataFrame, skill_demand: DataFrame) -> DataFrame:
    """Add the `skill_id` assigned by `build_skill_demand_summary` to each job-skill pair."""
    skill_ids = broadcast_if_measured_small(skill_demand.select("skill_id", "skill"))
    return (
        named_pairs.select("job_id", "skill")
        .join(skill_ids, "skill")
        .select("job_id", "skill_id", "skill")
    )


def build_skill_dimension(skill_demand: DataFrame) -> DataFrame:
    """Build the skill dimension table from the output of `build_skill_demand_summary`."""
    return skill_demand.select("skill_id", col("skill").alias("skill_name"))


def build_salary_summary(jobs: DataFrame, named_pairs: DataFrame) -> DataFrame:
    """Return the job count and mean salary figures per title, category, location and skill, in long format."""
    measures = [
        job_count(),
        *(
            exact_mean(jobs, column).alias(name)
            for name, column in SALARY_MEANS.items()
        ),
    ]
    job_stats = aggregate_grouping_sets(
        jobs, {name: name for name in SALARY_GROUPINGS}, *measures
    )
    skill_salaries = named_pairs.join(jobs.select("job_id", *SALARY_COLUMNS), "job_id")
    combined = job_stats.unionByName(
        aggregate_grouping_sets(skill_salaries, {"skill": "skill"}, *measures)
    )
    return combined.withColumnsRenamed({"section": "summary_type", "item": "category"})


def publish_views(model: Model, prefix: str = "") -> list[str]:
    """Register the model and its summaries as temporary views and return the view names.

    Unlike the exports, the views use the stored skill ids. They are evaluated lazily, so they always reflect the model.
    """
    pairs = model.named_pairs()
    views = {
        "jobs": model.jobs,
        "skills": model.skills,
        "job_skills": pairs,
        "skill_demand_summary": pairs.groupBy(
            "skill_id", col("skill").alias("skill_name")
        ).agg(job_count()),
        "salary_summary": build_salary_summary(model.jobs, pairs),
        **build_job_summaries(model.jobs),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


def build_job_summaries(jobs: DataFrame) -> dict[str, DataFrame]:
    """Build every summary in `JOB_SUMMARIES`, keyed by name."""
    return {name: build_job_summary(jobs, name) for name in JOB_SUMMARIES}


def aggregate_grouping_sets(
    df: DataFrame, sections: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate by several string columns in a single pass, with one grouping set per column.

    `sections` maps a label to its column; the result has the label as `section` and the value as `item`.
    """
    columns = list(sections.values())
    section = coalesce(
        *(when(grouping(column) == 0, label) for label, column in sections.items())
    )
    grouped = df.groupingSets([[column] for column in columns], *columns)
    return grouped.agg(
        section.alias("section"), coalesce(*columns).alias("item"), *aggregates
    ).drop(*columns)


def job_count() -> Column:
    """Return the `job_count` aggregate. Assumes one row per job within each group."""
    return count("*").alias("job_count")


def average_salary(jobs: DataFrame) -> Column:
    """Return the `average_salary_usd` aggregate: the mean salary midpoint, ignoring nulls."""
    return exact_mean(jobs).alias("average_salary_usd")


def _aggregate_jobs(
    jobs: DataFrame, *group_keys: str, **distinct_cols: str
) -> DataFrame:
    distinct_counts = (
        count_distinct(column).alias(name) for name, column in distinct_cols.items()
    )
    return jobs.groupBy(*group_keys).agg(
        job_count(), *distinct_counts, average_salary(jobs)
    )
