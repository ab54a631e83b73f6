"""Pipeline stages. Each can run independently, overwrites its previous output, and returns and logs its row counts."""

import logging
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull

from jobloom import schemas
from jobloom.distribute import run_concurrently, spread
from jobloom.operators import backfill, collection, summaries
from jobloom.operators.cards import parse_pages
from jobloom.operators.cleaning import clean_postings
from jobloom.operators.collection import CollectionSettings
from jobloom.operators.tagging import skill_pairs, tag_jobs
from jobloom.plans import workspace as outputs
from jobloom.plans.maintenance import load_database, refresh_model
from jobloom.plans.workspace import Counts, Workspace
from jobloom.sources.database import SETTINGS_PREFIX, Database
from jobloom.sources.raw_files import parse_file_records
from jobloom.sources.tables import read_parquet, write_parquet
from jobloom.sources.typed_csv import TIMESTAMP_FORMAT_MICROS, write_csv
from jobloom.storage import materialize
from jobloom.vocabulary import Vocabulary

logger = logging.getLogger(__name__)


def track_stage(name: str) -> Callable[[Callable[..., Counts]], Callable[..., Counts]]:
    """Return a decorator that records a stage's start and completion in the workspace."""

    def decorator(func: Callable[..., Counts]) -> Callable[..., Counts]:
        @wraps(func)
        def wrapper(workspace: Workspace, *args, **kwargs) -> Counts:
            workspace.begin(name)
            counts = func(workspace, *args, **kwargs)
            workspace.finish(name, counts)
            logger.info("Stage '%s' finished: %s", name, counts)
            return counts

        return wrapper

    return decorator


@track_stage("collect")
def collect_pages(
    workspace: Workspace,
    pages: DataFrame,
    profiles: DataFrame,
    vocabulary: Vocabulary,
    settings: CollectionSettings = CollectionSettings(),
    templates: DataFrame | None = None,
) -> Counts:
    """Parse and screen stored listing pages, then write the postings as CSV and a report of each page's outcome.

    If `templates` is given, backfill each source up to its quota with flagged synthetic postings and count those
    separately in a per-source report.
    """
    screened = materialize(
        collection.screen_pages(
            parse_pages(pages, profiles), vocabulary, settings.cap, settings.gate
        )
    )
    postings = collection.page_postings(screened)
    page_report = collection.build_page_report(screened)
    backfill_actions = {}
    if templates is not None:
        shortfalls = materialize(
            backfill.source_shortfall(
                postings, profiles, quota=settings.quota_for(profiles)
            )
        )
        postings = backfill.backfill_page_postings(
            postings, shortfalls, profiles, templates, settings.as_of
        )
        source_report = backfill.build_source_report(shortfalls, page_report)
        backfill_actions = {
            "boards": partial(
                write_parquet, source_report, workspace.path(outputs.SOURCE_REPORT)
            ),
            "placeholders": lambda: shortfalls.agg(F.sum("shortfall")).first()[0] or 0,
        }
    return run_concurrently(
        workspace.spark,
        pages=partial(write_parquet, page_report, workspace.path(outputs.PAGE_REPORT)),
        pages_without_postings=page_report.filter(
            col("outcome") != collection.DELIVERED
        ).count,
        postings=partial(
            write_csv,
            postings,
            workspace.path(outputs.PAGE_POSTINGS),
            TIMESTAMP_FORMAT_MICROS,
        ),
        **backfill_actions,
    )


@track_stage("collect")
def collect_files(workspace: Workspace, files: DataFrame) -> Counts:
    """Write the records parsed from delivered CSV files, quarantining malformed records and missing or empty files."""
    records = parse_file_records(files)
    path = workspace.path(outputs.FILE_RECORDS)
    record_count = write_parquet(records, path)
    written_records = read_parquet(
        workspace.spark,
        path,
        records.select("file_id", "row_no", "problem", "record").schema,
    )
    problem_count = write_parquet(
        written_records.filter(isnotnull("problem")),
        workspace.path(outputs.FILE_PROBLEMS),
    )
    return {"postings": record_count - problem_count, "problems": problem_count}


@track_stage("clean")
def clean(workspace: Workspace, raw: DataFrame, vocabulary: Vocabulary) -> Counts:
    """Clean and deduplicate the raw postings and write the resulting jobs."""
    counts = run_concurrently(
        workspace.spark,
        sightings=raw.count,
        jobs=lambda: write_parquet(
            clean_postings(raw, vocabulary), workspace.path(outputs.CLEANED_JOBS)
        ),
    )
    if "is_synthetic" in raw.columns:
        cleaned_jobs = read_parquet(
            workspace.spark, workspace.path(outputs.CLEANED_JOBS), schemas.FLAGGED_JOBS
        )
        counts["placeholders"] = cleaned_jobs.filter("is_synthetic").count()
    return counts | {"duplicates_removed": counts["sightings"] - counts["jobs"]}


@track_stage("tag")
def tag(
    workspace: Workspace,
    jobs: DataFrame,
    vocabulary: Vocabulary,
    unique_ids: bool = False,
) -> Counts:
    """Write the job-skill pairs and a copy of the jobs with their skill lists. The input is not modified."""
    tagged = tag_jobs(spread(jobs), vocabulary)
    path = workspace.path(outputs.TAGGED_JOBS)
    job_count = write_parquet(tagged, path)
    pairs = skill_pairs(read_parquet(workspace.spark, path, tagged.schema), unique_ids)
    return {
        "jobs": job_count,
        "job_skills": write_parquet(pairs, workspace.path(outputs.JOB_SKILLS)),
    }


@track_stage("load")
def load(
    workspace: Workspace,
    jobs: DataFrame,
    named_pairs: DataFrame,
    vocabulary: Vocabulary,
    initial_skills: DataFrame | None = None,
    database: Database | None = None,
) -> Counts:
    """Fully refresh the jobs and pairs in the workspace's model and, if one is given, in the database."""
    snapshot = workspace.snapshot()
    refresh_model(snapshot, jobs, named_pairs, vocabulary.skill_names, initial_skills)
    if database:
        load_database(database, snapshot.model(), vocabulary.skill_names)
    else:
        logger.info(
            "No database loaded: no connection settings, such as %surl, were given",
            SETTINGS_PREFIX,
        )
    table_names = ("jobs", "skills", "job_skills", "refused_jobs", "refused_pairs")
    return {name: snapshot.row_count(name) for name in table_names}


@track_stage("export")
def export(workspace: Workspace, jobs: DataFrame, named_pairs: DataFrame) -> Counts:
    """Write the dashboard's nine CSV tables from tagged jobs and their distinct `(job_id, skill)` pairs.

    If `jobs` has an `is_synthetic` column, it is retained and a tenth table counts the synthetic jobs per source.
    """
    export_schemas = (
        schemas.FLAGGED_EXPORTS if "is_synthetic" in jobs.columns else schemas.EXPORTS
    )

    def write_table(name: str, df: DataFrame) -> int:
        return write_csv(
            df.select(*export_schemas[name].names),
            workspace.path(outputs.EXPORTS, name),
        )

    def write_tables(tables: dict[str, DataFrame]) -> Counts:
        return run_concurrently(
            workspace.spark,
            **{name: partial(write_table, name, df) for name, df in tables.items()},
        )

    # Assigning skill ids triggers a separate Spark job, which should not block the other tables.
    counts = run_concurrently(
        workspace.spark,
        of_jobs=lambda: write_tables(_build_job_exports(jobs, named_pairs)),
        of_skills=lambda: write_tables(_build_skill_exports(named_pairs)),
    )
    return counts["of_jobs"] | counts["of_skills"]


def _build_job_exports(jobs: DataFrame, named_pairs: DataFrame) -> dict[str, DataFrame]:
    sorted_summaries = {
        name: summaries.build_job_summary(jobs, name).orderBy(
            desc("job_count"), group_key
        )
        for name, (group_key, _) in summaries.JOB_SUMMARIES.items()
    }
    salaries = summaries.build_salary_summary(jobs, named_pairs)
    sorted_salaries = salaries.orderBy(
        "summary_type", desc_nulls_last("salary_avg"), "category"
    )
    tables = {"jobs": jobs, **sorted_summaries, "salary_summary": sorted_salaries}
    if "is_synthetic" in jobs.columns:
        tables["placeholder_summary"] = backfill.summarize_synthetic_jobs(jobs).orderBy(
            "source_name"
        )
    return tables


def _build_skill_exports(named_pairs: DataFrame) -> dict[str, DataFrame]:
    skill_demand = summaries.build_skill_demand_summary(named_pairs)
    return {
        "skills": summaries.build_skill_dimension(skill_demand).orderBy("skill_id"),
        "job_skills": summaries.with_export_ids(named_pairs, skill_demand).orderBy(
            "skill", "job_id"
        ),
        "skill_demand_summary": skill_demand.orderBy(desc("job_count"), "skill"),
    }
