"""Queries that load, merge, validate and prune the three-table data model, in files and in a database.

Queries that share an `out_dir` operate on the same model. The stored tables in `data_dir` only seed its initial state.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from jobloom.model import with_skill_ids
from jobloom.operators import integrity, merging
from jobloom.operators.cleaning import clean_postings
from jobloom.operators.summaries import JOB_SUMMARIES
from jobloom.plans import maintenance, stages
from jobloom.plans.workspace import Workspace
from jobloom.sources.database import Database
from jobloom.sources.database_schema import PAIR_VIEW
from jobloom.sources.snapshots import Snapshot
from jobloom.sources.tables import DataFolder

# Default retention cutoff: jobs posted before this date are considered expired.
EXPIRED_BEFORE = date(2025, 6, 1)


def refresh_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the load stage on the staged batch and return the new model's jobs with their skill IDs."""
    model = _load_staged(spark, data_dir, out_dir).model()
    return with_skill_ids(model.jobs, model.pairs)


def database_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the staged batch into a database and return its jobs with their skill counts.

    Uses `database` if provided, then the database in the session config, and falls back to an embedded one.
    """
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    _load_staged(spark, data_dir, out_dir, database)
    skill_counts_df = (
        database.read("job_skills")
        .groupBy("job_id")
        .agg(count("*").alias("skill_count"))
    )
    return (
        database.read("jobs")
        .join(skill_counts_df, "job_id", "left")
        .fillna({"skill_count": 0})
    )


def database_read(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the stored model into a database, then read back every job joined to its skills.

    The database is resolved as in `database_load`. Its key constraints reject duplicate and orphaned job-skill pairs.
    """
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    maintenance.load_database(
        database, DataFolder(spark, data_dir).model().with_valid_pairs()
    )
    joined_df = database.read("jobs").join(database.read(PAIR_VIEW), "job_id", "left")
    return joined_df.select(
        "job_id",
        "skill_id",
        "skill",
        "job_title",
        "company_name",
        "salary_avg",
        "date_posted",
        "scraped_at",
    )


def database_summaries(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the stored model into a database and return the union of its six dashboard summary views.

    The database is resolved as in `database_load`. `item` is the grouping key; measures missing from a view are null.
    """
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    maintenance.load_database(
        database, DataFolder(spark, data_dir).model().with_valid_pairs()
    )
    key_cols_by_view = {view: key_col for view, (key_col, _) in JOB_SUMMARIES.items()}
    key_cols_by_view |= {
        "skill_demand_summary": "skill_name",
        "salary_summary": "category",
    }
    column_renames = {
        "unique_locations": "location_count",
        "unique_categories": "category_count",
        "salary_avg": "average_salary_usd",
    }
    view_dfs = (
        database.read(view)
        .withColumnsRenamed(column_renames | {key_col: "item"})
        .withColumn("view_name", lit(view))
        for view, key_col in key_cols_by_view.items()
    )
    count_cols = ["job_count", "company_count", "category_count", "location_count"]
    avg_cols = ["salary_min_avg", "salary_max_avg", "average_salary_usd"]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), view_dfs
    )
    return combined_df.select(
        "view_name", "summary_type", "item", "skill_id", *count_cols, *avg_cols
    )


def upsert_jobs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged batch into the stored jobs and return the resulting table."""
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    maintenance.upsert_jobs(snapshot, data["stored_jobs"], data["staged_jobs"])
    return snapshot["jobs"]


def merge_skill_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign IDs to new skills from the vocabulary and staged batch, and return the full skill dimension."""
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    skill_names = data.vocabulary().skill_names
    return maintenance.merge_skills(
        snapshot, data["stored_skills"], skill_names, data["staged_job_skills"]
    )


def merge_job_skills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged jobs, insert the staged job-skill pairs whose job and skill exist, and return all pairs."""
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    maintenance.upsert_jobs(snapshot, data["stored_jobs"], data["staged_jobs"])
    return maintenance.merge_pairs(snapshot, data.model(), data["staged_job_skills"])


def append_new_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw postings, append the new jobs, and return the match status of each cleaned job."""
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    cleaned_df = clean_postings(data["raw_jobs"], data.vocabulary())
    status_df = maintenance.append_new_jobs(snapshot, data["stored_jobs"], cleaned_df)
    return status_df.select(
        "job_id", "job_title", "company_name", "location", "status", "stored_job_id"
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expired_before: date = EXPIRED_BEFORE,
) -> DataFrame:
    """Delete expired jobs and skills no longer in the vocabulary; return the remaining jobs with their skill IDs."""
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    is_obsolete_skill = ~col("skill_name").isin(data.vocabulary().skill_names)
    maintenance.delete_jobs_and_skills(
        snapshot, data.model(), col("date_posted") < expired_before, is_obsolete_skill
    )
    return with_skill_ids(
        snapshot["jobs"].select("job_id", "date_posted"), snapshot["job_skills"]
    )


def evolve_jobs_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy jobs to the current schema, merge them with the stored jobs and return the result."""
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    maintenance.merge_legacy_jobs(snapshot, data["legacy_jobs"], data["stored_jobs"])
    return snapshot["jobs"]


def maintain_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expired_before: date = EXPIRED_BEFORE,
) -> DataFrame:
    """Update the model incrementally and return its jobs with their skill IDs.

    Merges the legacy jobs, the staged batch and new crawled postings with their skill tags, then deletes expired
    jobs and obsolete skills. Each step commits separately, so a failure leaves the model at the last completed step.
    """
    data = DataFolder(spark, data_dir)
    snapshot = _open_snapshot(spark, out_dir)
    base_model = data.model()
    vocabulary = data.vocabulary()
    staged_pairs_df = data["staged_job_skills"]
    maintenance.bootstrap_model(snapshot, base_model)
    maintenance.merge_legacy_jobs(snapshot, data["legacy_jobs"], base_model.jobs)
    maintenance.upsert_jobs(snapshot, base_model.jobs, data["staged_jobs"])
    maintenance.merge_skills(
        snapshot, base_model.skills, vocabulary.skill_names, staged_pairs_df
    )
    maintenance.merge_pairs(snapshot, base_model, staged_pairs_df)
    maintenance.append_new_jobs(
        snapshot,
        base_model.jobs,
        clean_postings(data["raw_jobs"], vocabulary),
        vocabulary,
    )
    is_obsolete_skill = ~col("skill_name").isin(vocabulary.skill_names)
    maintenance.delete_jobs_and_skills(
        snapshot, base_model, col("date_posted") < expired_before, is_obsolete_skill
    )

    job_cols = [
        "job_id",
        "source_name",
        "job_title",
        "job_category",
        "company_name",
        "location",
    ]
    jobs_df = snapshot["jobs"].select(
        *job_cols, "salary_min", "salary_max", "date_posted", "scraped_at"
    )
    return with_skill_ids(jobs_df, snapshot["job_skills"])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which jobs a refresh would insert, update, leave unchanged or delete, without writing anything."""
    data = DataFolder(spark, data_dir)
    return merging.diff_snapshot(
        data["stored_jobs"], merging.incoming_jobs(data["staged_jobs"])
    )


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all integrity constraint violations in the staged batch."""
    data = DataFolder(spark, data_dir)
    return integrity.find_integrity_violations(
        data["staged_jobs"], data["staged_job_skills"], data["stored_skills"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the staged batch."""
    return integrity.profile_columns(
        DataFolder(spark, data_dir)["staged_jobs"].drop("load_seq")
    )


def post_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-load validation counts: rows per table, and jobs per source and category."""
    return integrity.count_model_rows(DataFolder(spark, data_dir).model())


def _open_snapshot(spark: SparkSession, out_dir: str | None) -> Snapshot:
    return Workspace.at(spark, out_dir).snapshot()


def _load_staged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    database: Database | None = None,
) -> Snapshot:
    data = DataFolder(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    jobs_df = data["staged_jobs"]
    pairs_df = data["staged_job_skills"]
    stages.load(
        workspace, jobs_df, pairs_df, data.vocabulary(), data["stored_skills"], database
    )
    return workspace.snapshot()
