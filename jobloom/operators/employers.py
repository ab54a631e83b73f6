"""Entity resolution for spelling variants of company names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    md5,
    overlay,
    sequence,
    struct,
    unhex,
    when,
)

from jobloom.distribute import get_num_partitions, with_group_aggregates
from jobloom.functions.identity import normalize_for_matching
from jobloom.functions.text import NOT_SPECIFIED
from jobloom.operators.components import connected_components
from jobloom.storage import materialize

# Shorter names that differ by one character are more likely to be different companies than misspellings.
MIN_FUZZY_MATCH_LENGTH = 10


def company_name_groups(
    jobs: DataFrame, min_fuzzy_length: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Map each company name to the most frequent name in its cluster, with the cluster's total job count.

    Names match if they are equal or one edit apart, ignoring case and punctuation. Matching is transitive.
    """
    normalized_name = col("form")
    # A name that normalises to an empty string gets its own node: its raw text cannot equal any normalised name.
    node = _hash_text(
        when(normalized_name != "", normalized_name).otherwise(col("company_name"))
    )
    names = materialize(
        jobs.filter(col("company_name") != NOT_SPECIFIED)
        .groupBy("company_name")
        .agg(count("*").alias("job_count"))
        .withColumn("form", normalize_for_matching("company_name"))
        .withColumn("node", node)
    )
    fuzzy_candidates = (
        names.filter(length(normalized_name) >= min_fuzzy_length)
        .select("node", "form")
        .distinct()
    )
    clustered = names.join(
        connected_components(build_single_edit_edges(fuzzy_candidates)), "node", "left"
    ).select("company_name", "job_count", coalesce("component", "node").alias("group"))
    most_frequent = F.min(struct(-col("job_count"), "company_name"))
    totals = with_group_aggregates(
        clustered,
        "group",
        "company_name",
        best=most_frequent,
        group_job_count=F.sum("job_count"),
    )
    return totals.select(
        "company_name",
        "job_count",
        col("best.company_name").alias("standard_name"),
        "group_job_count",
    )


def build_single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting each `node` to those whose `form` is one insertion, deletion or substitution away.

    Each name is expanded into blocking keys by substituting or inserting a wildcard at every position. Two names
    share a key if and only if they are one edit apart, so every match is found without pairwise comparison. Block
    size is bounded by the alphabet size, and each node is linked only to the smallest node in its block.
    """
    pattern = overlay("form", lit("*"), "position", "replaced")
    return (
        normalized_names.repartition(
            get_num_partitions(normalized_names.sparkSession), "node"
        )
        .withColumn("position", explode(sequence(lit(1), length("form") + 1)))
        .withColumn("replaced", explode(lit([0, 1])))
        .select("node", _hash_text(pattern).alias("pattern"))
        .select(
            "node", F.min("node").over(Window.partitionBy("pattern")).alias("least")
        )
    )


def _hash_text(text: Column) -> Column:
    """Hash text to 128 bits so shuffle size grows linearly, rather than quadratically, with name length."""
    return unhex(md5(text))
