"""Merge staged jobs, skills and job-skill pairs into the stored model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    desc_nulls_last,
    equal_null,
    isnan,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from jobloom.distribute import (
    broadcast_if_small,
    get_first_row_per_key,
    join_null_safe,
    with_row_number,
    apply_bloom_filter,
)
from jobloom.functions.identity import duplicate_key
from jobloom.functions.text import nested_literal
from jobloom.model import Model
from jobloom.operators.cleaning import with_missing_columns
from jobloom.schemas import MONEY, SALARY_COLUMNS, STORED_JOBS
from jobloom.storage import materialize_columns


def salary_out_of_range() -> Column:
    """Check whether any non-null, non-NaN salary value overflows the stored type. Never evaluates to null."""
    min_overflows, max_overflows, avg_overflows = (
        isnotnull(name) & ~isnan(name) & col(name).try_cast(MONEY).isNull()
        for name in SALARY_COLUMNS
    )
    return min_overflows | max_overflows | avg_overflows


def get_rejection_reason() -> Column:
    """Return the reason a staged row cannot be loaded into the jobs table, or null if it is valid."""
    return (
        when(isnull("job_id"), "null_job_id")
        .when(isnull("job_title"), "null_job_title")
        .when(salary_out_of_range(), "salary_out_of_range")
    )


def refused_jobs(staged: DataFrame) -> DataFrame:
    """Return the staged rows that fail validation, unchanged except for an added `reason` column."""
    return staged.withColumn("reason", get_rejection_reason()).filter(
        isnotnull("reason")
    )


def get_valid_jobs(staged: DataFrame) -> DataFrame:
    """Return the valid staged rows, with `skills` dropped and salaries rounded to cents. NaN becomes null."""
    salary_casts = {name: col(name).try_cast(MONEY) for name in SALARY_COLUMNS}
    return (
        staged.filter(get_rejection_reason().isNull())
        .withColumns(salary_casts)
        .drop("skills")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the highest `load_seq` for each job. A null `load_seq` is treated as the oldest."""
    return get_first_row_per_key(versions, "job_id", desc_nulls_last("load_seq"))


def incoming_jobs(staged: DataFrame) -> DataFrame:
    """Return one valid row per job ID in the stored schema. A batch without `load_seq` must have unique IDs."""
    valid_jobs = get_valid_jobs(staged)
    return (
        get_latest_versions(valid_jobs) if "load_seq" in staged.columns else valid_jobs
    ).select(*STORED_JOBS.names)


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming jobs by `job_id`, replacing matching stored rows in full.

    Stored jobs are shuffled only if a Bloom filter indicates that their ID may be in the incoming batch.
    """
    candidates, unaffected = _split_by_bloom_filter(stored, incoming)
    return (
        candidates.join(incoming, "job_id", "left_anti")
        .unionByName(unaffected)
        .unionByName(incoming)
    )


def migrate_jobs_schema(legacy_jobs: DataFrame) -> DataFrame:
    """Migrate a legacy jobs table to the current schema, matching columns by name and adding missing ones as null."""
    padded = with_missing_columns(legacy_jobs, STORED_JOBS)
    return padded.select(
        *(col(field.name).cast(field.dataType) for field in STORED_JOBS)
    )


def diff_snapshot(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare stored jobs with an incoming snapshot and return the change type and changed columns per job ID."""
    compare_columns = sorted(set(STORED_JOBS.names) - {"job_id"})
    old, new = col("old"), col("new")
    column_diffs = array(
        *(when(~equal_null(old[name], new[name]), name) for name in compare_columns)
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(size("changed_columns") > 0, "changed")
        .otherwise("unchanged")
    )
    in_both = old.isNotNull() & new.isNotNull()
    return (
        stored.select("job_id", struct(*compare_columns).alias("old"))
        .join(
            incoming.select("job_id", struct(*compare_columns).alias("new")),
            "job_id",
            "full",
        )
        .withColumn(
            "changed_columns",
            when(in_both, array_compact(column_diffs)).otherwise(array()),
        )
        .select("job_id", change_type.alias("change_type"), "changed_columns")
    )


def match_existing_postings(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `status` (`known_id`, `known_posting`, `refused` or `new`) and the matching `stored_job_id`.

    Stored jobs are first reduced to one ID per deduplication key, so shared keys cause no join fan-out. Matching
    uses only IDs and keys; text columns are shuffled only for jobs that may have a match.
    """
    dedup_key = duplicate_key("job_title", "company_name", "location").alias(
        "duplicate_key"
    )
    id_lookup = stored.select("job_id", col("job_id").alias("same_id"))
    key_lookup = stored.groupBy(dedup_key).agg(F.min("job_id").alias("same_posting"))
    status = (
        when(isnotnull("same_id"), "known_id")
        .when(isnotnull("same_posting"), "known_posting")
        .when(salary_out_of_range(), "refused")
        .otherwise("new")
    )
    jobs = materialize_columns(cleaned)
    matches = materialize_columns(
        jobs.select("job_id", dedup_key)
        .join(key_lookup, "duplicate_key", "left")
        .distinct()
        .join(id_lookup, "job_id", "left")
        .dropna(how="all", subset=["same_id", "same_posting"])
    )
    candidates, unmatched = _split_by_bloom_filter(jobs, matches)
    matched = join_null_safe(
        candidates.select("*", dedup_key), matches, ["job_id", "duplicate_key"], "left"
    )
    return (
        materialize_columns(matched.drop("duplicate_key"))
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            *cleaned.columns,
            status.alias("status"),
            coalesce("same_id", "same_posting").alias("stored_job_id")
        )
    )


def extend_skills(
    skills: DataFrame, vocabulary_names: Sequence[str], staged_pairs: DataFrame
) -> DataFrame:
    """Append new skills to the skill dimension and add each skill's `origin`. Existing IDs are preserved.

    New IDs are assigned to vocabulary skills first, in vocabulary order, then to staged names in code point order.
    """
    vocabulary_skills = skills.sparkSession.tvf.posexplode(
        nested_literal(list(vocabulary_names), "array<string>")
    )
    candidates = vocabulary_skills.toDF("position", "skill").unionByName(
        staged_pairs.select("skill").dropna(), allowMissingColumns=True
    )
    new_names = (
        candidates.groupBy(col("skill").alias("skill_name"))
        .agg(F.min("position").alias("position"))
        .join(skills, "skill_name", "left_anti")
    )
    max_id = coalesce(skills.agg(F.max("skill_id")).scalar(), lit(0))
    new_skills = with_row_number(
        new_names, "number", [asc_nulls_last("position"), "skill_name"]
    ).select(
        (max_id + col("number")).alias("skill_id"),
        "skill_name",
        when(isnull("position"), "staged").otherwise("vocabulary").alias("origin"),
    )
    return skills.select(
        "skill_id", "skill_name", lit("stored").alias("origin")
    ).unionByName(new_skills)


def resolve_pairs(
    staged_pairs: DataFrame, jobs: DataFrame, skills: DataFrame
) -> DataFrame:
    """Return each distinct staged pair with its `row_count`, `skill_id` and rejection `reason` (null if valid)."""
    skill_lookup = broadcast_if_small(
        skills.select(col("skill_name").alias("skill"), "skill_id")
    )
    reason = (
        when(isnull("job_id") | isnull("skill"), "null_in_pair")
        .when(isnull("skill_id"), "unknown_skill")
        .when(isnull("job_known"), "unknown_job")
    )
    return (
        staged_pairs.groupBy("job_id", "skill")
        .agg(count("*").alias("row_count"))
        .join(jobs.select("job_id", lit(True).alias("job_known")), "job_id", "left")
        .join(skill_lookup, "skill", "left")
        .withColumn("reason", reason)
    )


def get_valid_pairs(resolved: DataFrame) -> DataFrame:
    """Return the valid rows from `resolve_pairs` in the stored schema."""
    return resolved.filter(isnull("reason")).select("job_id", "skill_id")


def refused_pairs(resolved: DataFrame) -> DataFrame:
    """Return the invalid rows from `resolve_pairs` with their rejection reason."""
    return resolved.filter(isnotnull("reason")).select(
        "job_id", "skill", "row_count", "reason"
    )


def union_pairs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate stored and incoming pairs, flagging those not already stored as `added`."""
    flagged = stored.withColumn("added", lit(False)).unionByName(
        incoming.withColumn("added", lit(True))
    )
    return flagged.groupBy("job_id", "skill_id").agg(bool_and("added").alias("added"))


def cascade_delete(model: Model, delete_job: Column, delete_skill: Column) -> Model:
    """Return the model with the jobs and skills that match the delete conditions removed, along with their pairs."""
    jobs = model.jobs.filter(~coalesce(delete_job, lit(False)))
    skills = model.skills.filter(~coalesce(delete_skill, lit(False)))
    return Model(jobs, skills, model.pairs).with_valid_pairs()


def _split_by_bloom_filter(
    jobs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split jobs into those whose ID may be in `lookup` and those whose ID definitely is not, without shuffling them."""
    ids = lookup.select(col("job_id").cast(jobs.schema["job_id"].dataType))
    return apply_bloom_filter(jobs, col("job_id"), ids), apply_bloom_filter(
        jobs, col("job_id"), ids, "left_anti"
    )
