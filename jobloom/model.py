"""The normalized data model: jobs, skills and the job-skill bridge table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from jobloom.distribute import broadcast_if_small
from jobloom.functions.skills import format_skill_list
from jobloom.schemas import CLEANED_JOBS


@dataclass(frozen=True)
class Model:
    """Jobs with unique ids, skills with unique ids and names, and `(job_id, skill_id)` pairs.

    Pairs may contain duplicates and may reference a missing job or skill. A job has no more distinct pairs than
    there are skills, so the skill count bounds the size of every per-job array.
    """

    jobs: DataFrame
    skills: DataFrame
    pairs: DataFrame

    def named_pairs(self) -> DataFrame:
        """Return `job_id`, the stored `skill_id` and `skill` for each distinct pair whose skill exists."""
        return join_skill_names(deduplicate_pairs(self.pairs), self.skills)

    def links(self, *job_columns: str) -> DataFrame:
        """Return the `named_pairs` whose job also exists, with the given job columns."""
        pairs_with_job = deduplicate_pairs(self.pairs).join(
            self.jobs.select("job_id", *job_columns), "job_id"
        )
        return join_skill_names(pairs_with_job, self.skills)

    def skill_names_by_job(self) -> DataFrame:
        """Return the distinct `skill_names`, ordered by skill id, for each `job_id` that has a pair."""
        sorted_skills = sort_array(collect_set(struct("skill_id", "skill")))
        return (
            join_skill_names(self.pairs, self.skills)
            .groupBy("job_id")
            .agg(sorted_skills["skill"].alias("skill_names"))
        )

    def jobs_with_skill_list(self) -> DataFrame:
        """Return the jobs in the dashboard's 18-column schema, with the `skills` list ordered by skill id."""
        skill_lists = self.skill_names_by_job().select(
            "job_id", format_skill_list("skill_names").alias("skills")
        )
        return self.jobs.join(skill_lists, "job_id", "left").select(*CLEANED_JOBS.names)

    def with_valid_pairs(self) -> Model:
        """Return the model with duplicate and orphan pairs removed."""
        pairs_with_skill = self.pairs.join(
            broadcast_if_small(self.skills), "skill_id", "left_semi"
        )
        # Collecting one set per job lets the deduplication and the join to jobs share a single shuffle.
        skill_sets = pairs_with_skill.groupBy("job_id").agg(
            collect_set("skill_id").alias("skill_ids")
        )
        valid_sets = skill_sets.join(self.jobs, "job_id", "left_semi")
        return Model(
            self.jobs,
            self.skills,
            valid_sets.select("job_id", explode("skill_ids").alias("skill_id")),
        )

    def orphan_pairs(self) -> DataFrame:
        """Return the pairs that reference a missing job or skill, with a `reason` column."""
        jobs = self.jobs.select("job_id", lit(True).alias("has_job"))
        skills = broadcast_if_small(
            self.skills.select("skill_id", lit(True).alias("has_skill"))
        )
        reason = when(isnull("has_skill"), "unknown_skill").when(
            isnull("has_job"), "unknown_job"
        )
        joined = self.pairs.join(jobs, "job_id", "left").join(
            skills, "skill_id", "left"
        )
        return joined.select("job_id", "skill_id", reason.alias("reason")).dropna(
            subset="reason"
        )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct `(job_id, skill_id)` pairs."""
    return pairs.select("job_id", "skill_id").distinct()


def join_skill_names(pairs: DataFrame, skills: DataFrame) -> DataFrame:
    """Add the skill name as `skill`, dropping rows with an unknown `skill_id`."""
    skill_names = broadcast_if_small(
        skills.select("skill_id", col("skill_name").alias("skill"))
    )
    return pairs.join(skill_names, "skill_id").select(*pairs.columns, "skill")


def with_skill_ids(
    jobs: DataFrame, pairs: DataFrame, output_col: str = "skill_ids"
) -> DataFrame:
    """Add a sorted array of each job's distinct skill ids, empty for jobs without pairs."""
    skill_ids = pairs.groupBy("job_id").agg(
        sort_array(collect_set("skill_id")).alias(output_col)
    )
    return jobs.join(skill_ids, "job_id", "left").withColumn(
        output_col, coalesce(output_col, array())
    )
