"""Summaries, dashboard measures and rankings of the stored jobs, and approximate aggregates of the raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.operators import (
    breakdowns,
    employers,
    measures,
    pay,
    rankings,
    sketches,
    summaries,
)
from jobloom.plans.workspace import Workspace
from jobloom.sources.tables import DataFolder, read_parquet, write_parquet

VIEW_PREFIX = "market_"


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job and company counts and average salary per location."""
    return summaries.build_job_summary(
        _read_stored_jobs(spark, data_dir), "location_summary"
    )


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job, company and category counts and average salary per source."""
    return summaries.build_job_summary(
        _read_stored_jobs(spark, data_dir), "source_summary"
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job, company and location counts and average salary per category."""
    return summaries.build_job_summary(
        _read_stored_jobs(spark, data_dir), "category_summary"
    )


def company_hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job, location and category counts and average salary per company."""
    return summaries.build_job_summary(
        _read_stored_jobs(spark, data_dir), "company_hiring_summary"
    )


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job counts and average salary bounds by title, category, location and skill."""
    model = DataFolder(spark, data_dir).model()
    return summaries.build_salary_summary(model.jobs, model.named_pairs())


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key job market metrics as a single row."""
    return summaries.build_market_overview(_read_stored_jobs(spark, data_dir))


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the model and its summaries as `market_*` views, and query them for demand and salary per skill."""
    summaries.publish_views(DataFolder(spark, data_dir).model(), VIEW_PREFIX)
    return spark.sql(f"""
        SELECT skill_id, skill_name, demand.job_count, salary_min_avg, salary_max_avg, salary_avg
        FROM {VIEW_PREFIX}skill_demand_summary AS demand
        JOIN {VIEW_PREFIX}salary_summary AS pay ON pay.summary_type = 'skill' AND pay.category = demand.skill_name
        """)


def headline_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve dashboard measures directly from the stored model, as a single row."""
    return measures.evaluate_measures(DataFolder(spark, data_dir).model())


def measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve measures by category, location and experience level, including all subtotals."""
    dimensions = ["job_category", "location", "experience_level"]
    return measures.evaluate_measures_with_subtotals(
        DataFolder(spark, data_dir).model(), dimensions
    )


def measures_under_skill_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures for full-time jobs by category and skill. The skill filters job-skill pairs, not jobs."""
    is_full_time = col("employment_type") == "Full-time"
    return measures.evaluate_measures_by_skill(
        DataFolder(spark, data_dir).model(), "job_category", is_full_time
    )


def categories_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of job categories for each source."""
    return breakdowns.category_mix(
        _read_stored_jobs(spark, data_dir), "source_name", "source_share"
    )


def company_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of job categories for each company."""
    return breakdowns.category_mix(
        _read_stored_jobs(spark, data_dir), "company_name", "company_share"
    )


def category_location_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate job counts by category and location, including empty cells and marginal totals."""
    return breakdowns.category_location_matrix(_read_stored_jobs(spark, data_dir))


def weekly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly job counts and salaries per category."""
    return breakdowns.weekly_demand(_read_stored_jobs(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sources, categories, locations and skills, plus categories ranked by salary."""
    return rankings.build_exploration_report(DataFolder(spark, data_dir).model())


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by job count."""
    return rankings.get_top_companies(_read_stored_jobs(spark, data_dir))


def entry_level_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by their entry-level openings."""
    return rankings.rank_entry_level_categories(_read_stored_jobs(spark, data_dir))


def best_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by job count, then by salary."""
    return rankings.rank_locations(_read_stored_jobs(spark, data_dir))


def most_useful_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how often their jobs include a salary."""
    return rankings.rank_sources_by_salary_coverage(_read_stored_jobs(spark, data_dir))


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all spelling variants of a company name to one canonical name."""
    return employers.company_name_groups(_read_stored_jobs(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose salary is far enough from their peer group's median to suggest a parsing error."""
    return pay.find_salary_outliers(_read_stored_jobs(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary percentiles per category and experience level."""
    return pay.estimate_salary_quantiles(_read_stored_jobs(spark, data_dir))


def approx_crawl_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches per source and run, then estimate distinct postings and companies from the sketches alone."""
    sketches_df = sketches.build_hll_sketches(DataFolder(spark, data_dir)["raw_jobs"])
    path = Workspace.at(spark, out_dir).extract_path("reach_sketches")
    write_parquet(sketches_df, path)
    return sketches.estimate_distinct_counts(
        read_parquet(spark, path, sketches_df.schema)
    )


def approx_heavy_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies that account for roughly 0.5% or more of the raw postings."""
    return sketches.find_frequent_employers(DataFolder(spark, data_dir)["raw_jobs"])


def _read_stored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["stored_jobs"]
