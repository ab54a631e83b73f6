"""Data integrity checks for staged batches and the loaded model."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from jobloom.errors import IntegrityError
from jobloom.model import Model
from jobloom.operators.merging import resolve_pairs, salary_out_of_range
from jobloom.operators.summaries import aggregate_grouping_sets


def find_integrity_violations(
    staged_jobs: DataFrame, staged_pairs: DataFrame, skills: DataFrame
) -> DataFrame:
    """Return a batch's uniqueness, not-null, range and foreign key violations, with the row count for each."""
    row_count = col("row_count")
    has_job_id = isnotnull("job_id")
    has_skill = isnotnull("skill")
    job_stats = staged_jobs.groupBy("job_id").agg(
        F.count("*").alias("row_count"),
        count_if(isnull("job_title")).alias("untitled"),
        count_if(salary_out_of_range()).alias("out_of_range"),
    )
    job_rules = {
        "null_job_id": when(~has_job_id, row_count),
        "null_job_title": col("untitled"),
        "repeated_job_id": when(has_job_id & (row_count > 1), row_count),
        "salary_out_of_range": col("out_of_range"),
    }
    pair_rules = {
        "null_in_pair": when(~has_job_id | ~has_skill, row_count),
        "repeated_pair": when(has_job_id & has_skill & (row_count > 1), row_count),
        "unknown_job": when(has_job_id & isnull("job_known"), row_count),
        "unknown_skill": when(has_skill & isnull("skill_id"), row_count),
    }
    job_violations = _unpivot_violations(
        job_stats.withColumn("skill", lit(None).cast("string")), job_rules
    )
    return job_violations.unionByName(
        _unpivot_violations(resolve_pairs(staged_pairs, job_stats, skills), pair_rules)
    )


def require_unique(rows: DataFrame, key: str, table_name: str) -> None:
    """Raise `IntegrityError` if the `key` column contains duplicates or nulls."""
    violation = (
        rows.groupBy(key).count().filter((col("count") > 1) | isnull(key)).first()
    )
    if violation:
        raise IntegrityError(
            f"{table_name}.{key} is no key: {violation[key]!r} is on {violation['count']} row(s)"
        )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's data type, non-null count and null count in a single pass. NaN counts as null."""
    profiles = []
    for field in rows.schema:
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        non_null_count = F.count(
            nanvl(field.name, lit(None)) if is_float else field.name
        )
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                non_null_count.alias("non_null_count"),
                (F.count("*") - non_null_count).alias("null_count"),
            )
        )
    return rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_model_rows(model: Model) -> DataFrame:
    """Count the rows in each model table and the jobs per source and per category."""
    row_count = F.count("*").alias("row_count")
    tables = {"jobs": model.jobs, "skills": model.skills, "job_skills": model.pairs}
    table_counts = [
        df.select(lit("table"), lit(name), row_count) for name, df in tables.items()
    ]
    group_counts = aggregate_grouping_sets(
        model.jobs, {"source": "source_name", "category": "job_category"}, row_count
    )
    return reduce(DataFrame.union, table_counts, group_counts)


def _unpivot_violations(
    grouped: DataFrame, violation_counts: Mapping[str, Column]
) -> DataFrame:
    counts = [count.alias(violation) for violation, count in violation_counts.items()]
    unpivoted = grouped.select("job_id", "skill", *counts).unpivot(
        ["job_id", "skill"], None, "violation", "row_count"
    )
    return unpivoted.filter(col("row_count") > 0).select(
        "violation", "job_id", "skill", "row_count"
    )
