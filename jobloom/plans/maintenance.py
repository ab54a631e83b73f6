"""Batch jobs that update the stored model. Each publishes its tables and rejected rows as a single snapshot.

Each batch job starts from the snapshot's current tables. The `initial_*` arguments are only fallbacks for tables
that have never been published, so the batch jobs can run in any order without reverting each other's changes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from jobloom.distribute import run_concurrently
from jobloom.errors import IntegrityError
from jobloom.model import Model
from jobloom.operators import merging
from jobloom.operators.tagging import skill_pairs, tag_jobs
from jobloom.schemas import STORED_JOBS, STORED_SKILLS
from jobloom.sources.database import Database
from jobloom.sources.snapshots import Snapshot
from jobloom.sources.tables import empty_table
from jobloom.storage import materialize
from jobloom.vocabulary import Vocabulary


def replace_tables(snapshot: Snapshot, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently and return the written tables."""
    writes = {name: partial(snapshot.replace, name, df) for name, df in tables.items()}
    return run_concurrently(snapshot.spark, **writes)


def publish_model(snapshot: Snapshot) -> None:
    """Publish the snapshot's changes, or raise `IntegrityError` if a pair references a missing job or skill."""
    if "job_skills" in snapshot and (
        orphan_count := snapshot.model().orphan_pairs().count()
    ):
        raise IntegrityError(
            f"Nothing was published in {snapshot.root}: {orphan_count} pairs lack their job or their skill"
        )
    snapshot.publish()


def bootstrap_model(snapshot: Snapshot, initial_model: Model) -> None:
    """Publish any model tables missing from the snapshot. Pairs with a missing job or skill go to `orphan_pairs`."""
    model = get_current_model(snapshot, initial_model)
    tables = {
        "jobs": model.jobs,
        "skills": model.skills,
        "job_skills": model.with_valid_pairs().pairs,
    }
    if missing_tables := {
        name: df for name, df in tables.items() if name not in snapshot
    }:
        replace_tables(snapshot, **missing_tables, orphan_pairs=model.orphan_pairs())
        publish_model(snapshot)


def get_current_model(snapshot: Snapshot, initial_model: Model) -> Model:
    """Return the snapshot's model, falling back to `initial_model` for missing tables."""
    return Model(
        snapshot.get("jobs", initial_model.jobs),
        snapshot.get("skills", initial_model.skills),
        snapshot.get("job_skills", initial_model.pairs),
    )


def refresh_model(
    snapshot: Snapshot,
    staged_jobs: DataFrame,
    staged_pairs: DataFrame,
    vocabulary_names: Sequence[str],
    initial_skills: DataFrame | None = None,
) -> None:
    """Fully refresh jobs and pairs from a staged batch. Skills keep their ids; `initial_skills` seeds a new model."""
    existing_skills = snapshot.get("skills", initial_skills)
    if existing_skills is None:
        existing_skills = empty_table(snapshot.spark, STORED_SKILLS)
    written = run_concurrently(
        snapshot.spark,
        jobs=lambda: snapshot.replace("jobs", merging.incoming_jobs(staged_jobs)),
        refused=lambda: snapshot.replace(
            "refused_jobs", merging.refused_jobs(staged_jobs)
        ),
        skills=lambda: snapshot.replace(
            "skills",
            merging.extend_skills(existing_skills, vocabulary_names, staged_pairs).drop(
                "origin"
            ),
        ),
    )
    resolved = materialize(
        merging.resolve_pairs(staged_pairs, written["jobs"], written["skills"])
    )
    replace_tables(
        snapshot,
        job_skills=merging.get_valid_pairs(resolved),
        refused_pairs=merging.refused_pairs(resolved),
    )
    snapshot.publish()


def upsert_jobs(
    snapshot: Snapshot, initial_jobs: DataFrame, staged_jobs: DataFrame
) -> None:
    """Insert new jobs and overwrite existing ones."""
    merged = merging.upsert(
        snapshot.get("jobs", initial_jobs), merging.incoming_jobs(staged_jobs)
    )
    replace_tables(
        snapshot, jobs=merged, refused_jobs=merging.refused_jobs(staged_jobs)
    )
    publish_model(snapshot)


def merge_skills(
    snapshot: Snapshot,
    initial_skills: DataFrame,
    vocabulary_names: Sequence[str],
    staged_pairs: DataFrame,
) -> DataFrame:
    """Add new skills to the skill dimension and return it with each skill's `origin`."""
    extended = materialize(
        merging.extend_skills(
            snapshot.get("skills", initial_skills), vocabulary_names, staged_pairs
        )
    )
    snapshot.replace("skills", extended.drop("origin"))
    publish_model(snapshot)
    return extended


def merge_pairs(
    snapshot: Snapshot, initial_model: Model, staged_pairs: DataFrame
) -> DataFrame:
    """Append the new staged pairs whose job and skill exist. Return new and existing pairs with an `added` flag."""
    model = get_current_model(snapshot, initial_model)
    bootstrap_model(snapshot, initial_model)
    resolved = materialize(
        merging.resolve_pairs(staged_pairs, model.jobs, model.skills)
    )
    merged = materialize(
        merging.union_pairs(model.pairs, merging.get_valid_pairs(resolved))
    )
    run_concurrently(
        snapshot.spark,
        added=partial(
            snapshot.append, "job_skills", merged.filter("added").drop("added")
        ),
        refused=partial(
            snapshot.replace, "refused_pairs", merging.refused_pairs(resolved)
        ),
    )
    publish_model(snapshot)
    return merged


def append_new_jobs(
    snapshot: Snapshot,
    initial_jobs: DataFrame,
    cleaned_jobs: DataFrame,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Append the cleaned jobs that match no stored job by id or content. Return all input jobs with their `status`.

    If `vocabulary` is given, also tag the new jobs and append their job-skill pairs. This requires the snapshot to
    already contain a model.
    """
    classified = merging.match_existing_postings(
        cleaned_jobs, snapshot.get("jobs", initial_jobs)
    )
    new_jobs, rejected_jobs = (
        classified.filter(col("status") == status) for status in ("new", "refused")
    )
    valid_jobs = merging.get_valid_jobs(new_jobs).select(*STORED_JOBS.names)
    writes = {
        "jobs": partial(
            snapshot.append,
            "jobs",
            valid_jobs if "jobs" in snapshot else initial_jobs.unionByName(valid_jobs),
        ),
        "refused": partial(
            snapshot.replace,
            "refused_postings",
            merging.refused_jobs(rejected_jobs[cleaned_jobs.columns]),
        ),
    }
    if vocabulary is not None:
        # Each job has few pairs, so a single shuffle on job_id can serve both the aggregation and the join.
        named_pairs = skill_pairs(
            tag_jobs(new_jobs, vocabulary), unique_ids=True
        ).repartition("job_id")
        valid_pairs = merging.get_valid_pairs(
            merging.resolve_pairs(named_pairs, valid_jobs, snapshot["skills"])
        )
        writes["pairs"] = partial(snapshot.append, "job_skills", valid_pairs)
    run_concurrently(snapshot.spark, **writes)
    publish_model(snapshot)
    return classified


def delete_jobs_and_skills(
    snapshot: Snapshot,
    initial_model: Model,
    job_condition: Column,
    skill_condition: Column,
) -> None:
    """Delete the jobs and skills that match the conditions, cascading to their pairs."""
    remaining = merging.cascade_delete(
        get_current_model(snapshot, initial_model), job_condition, skill_condition
    )
    replace_tables(
        snapshot,
        jobs=remaining.jobs,
        skills=remaining.skills,
        job_skills=remaining.pairs,
    )
    publish_model(snapshot)


def merge_legacy_jobs(
    snapshot: Snapshot, legacy_jobs: DataFrame, initial_jobs: DataFrame
) -> None:
    """Migrate a legacy jobs table and merge it into the current one. Current rows take precedence on id conflicts."""
    snapshot.replace(
        "jobs",
        merging.upsert(
            merging.migrate_jobs_schema(legacy_jobs), snapshot.get("jobs", initial_jobs)
        ),
    )
    publish_model(snapshot)


def load_database(
    database: Database, model: Model, vocabulary_names: Sequence[str] = ()
) -> None:
    """Replace the database's jobs and pairs with the model's, preserving the database's existing skill ids."""
    database.ensure_schema()
    if database.row_count("skills"):
        skill_names = model.skills.select(col("skill_name").alias("skill"))
        skills = materialize(
            merging.extend_skills(
                database.read("skills"), vocabulary_names, skill_names
            ).drop("origin")
        )
        remapped_pairs = merging.resolve_pairs(model.named_pairs(), model.jobs, skills)
        model = Model(model.jobs, skills, merging.get_valid_pairs(remapped_pairs))
    database.replace_model(model)
