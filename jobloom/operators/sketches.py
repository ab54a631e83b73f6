"""Approximate aggregations over the raw crawl, using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    count,
    desc,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from jobloom.functions.names import standardize_company, standardize_source
from jobloom.functions.text import NOT_SPECIFIED, default_if_empty

# 2^14 registers give a standard error under 1% in at most 16 KB.
HLL_LG_CONFIG_K = 14
# This many counters keep the estimation error below 0.04% of the total row count.
MAX_TRACKED_ITEMS = 10_000
_NUM_MERGE_GROUPS = 256

_CARDINALITY_COLUMNS = {"approx_job_ids": "job_id", "approx_companies": "company_name"}


def build_hll_sketches(raw_jobs: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of job ids and employers per source and run date."""
    sketches = (
        hll_sketch_agg(default_if_empty(column), HLL_LG_CONFIG_K).alias(name)
        for name, column in _CARDINALITY_COLUMNS.items()
    )
    by_source_and_run = raw_jobs.groupBy(
        standardize_source("source_name").alias("source_name"), "run_date"
    )
    return by_source_and_run.agg(count("*").alias("sighting_count"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct job ids and employers by source and run, by source, by run and overall.

    Only the output of `build_hll_sketches` is needed, not the raw data.
    """
    grouping_labels = lit(["source_run", "source", "run", "all"])
    estimates = sketches.cube("source_name", "run_date").agg(
        get(grouping_labels, grouping_id().cast("int")).alias("slice_by"),
        F.sum("sighting_count").alias("sighting_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _CARDINALITY_COLUMNS
        ),
    )
    return estimates.select(
        "slice_by", "source_name", "run_date", "sighting_count", *_CARDINALITY_COLUMNS
    )


def find_frequent_employers(
    raw_jobs: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the employers estimated to account for at least `min_share` of the rows that have an employer.

    Each task shuffles one frequent-items sketch instead of its employer names. The sketches are merged in a fixed
    number of groups, and the per-group estimates are then summed.
    """
    company_name = nullif(standardize_company("company_name"), lit(NOT_SPECIFIED))
    top_k = call_function(
        "approx_top_k", col("name"), lit(MAX_TRACKED_ITEMS), lit(MAX_TRACKED_ITEMS)
    )
    # Carry the total row count alongside the estimates, as a sentinel entry with a null name.
    total_entry = struct(
        lit(None).cast("string").alias("item"), count("name").alias("count")
    )
    estimates = array_append(
        F.filter(top_k, lambda entry: entry["item"].isNotNull()), total_entry
    )
    total_rows = F.max(when(isnull("company_name"), col("approx_count"))).over(
        Window.partitionBy()
    )
    return (
        raw_jobs.select(
            company_name.alias("name"),
            (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(estimates.alias("estimates"))
        .select(inline("estimates"))
        .groupBy(col("item").alias("company_name"))
        .agg(F.sum("count").alias("approx_count"))
        # At most 1 / min_share employers can reach the threshold.
        .orderBy(desc("approx_count"))
        .limit(int(2 / min_share))
        .withColumn("total_rows", total_rows)
        .filter(
            isnotnull("company_name")
            & (col("approx_count") >= col("total_rows") * min_share)
        )
    )
