"""Incrementally maintain the jobs table and its category summary from staged rows that may arrive out of order.

The table is merge-on-read, because a full rewrite per batch would scale with the table size. Each batch appends to
`job_changes`, `read_current_jobs` merges those changes with `base_jobs`, and periodic compaction writes the result as
the new base. Both tables store `load_seq`, so a late-arriving older version never overwrites a newer one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from jobloom.distribute import run_concurrently
from jobloom.operators.merging import get_latest_versions, refused_jobs, get_valid_jobs
from jobloom.sources.snapshots import Snapshot
from jobloom.storage import materialize
from jobloom.streaming.batches import (
    filter_by_batch_keys,
    start_publishing,
    filter_new_rows,
)
from jobloom.streaming.category_summary import (
    apply_summary_deltas,
    compute_summary_deltas,
    compact_membership_log,
)

BATCHES_PER_COMPACTION = 32


def start_jobs_upsert(
    staged: DataFrame,
    stored: DataFrame,
    out_dir: str,
    every: str | None = None,
    summarise: bool = False,
    batches_per_base: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Start a stream that upserts staged rows into a jobs table initialised from `stored`.

    Invalid rows are deduplicated and appended to `refused_jobs`. Set `summarise` to also maintain the category
    summary; this option only takes effect on the first run.
    """
    initial_snapshot = Snapshot(stored.sparkSession, out_dir)
    if "base_jobs" not in initial_snapshot:
        base_df = initial_snapshot.replace(
            "base_jobs", stored.select(lit(None).cast("long").alias("load_seq"), "*")
        )
        if summarise:
            apply_summary_deltas(initial_snapshot, compute_summary_deltas(base_df, 1))
        initial_snapshot.publish()

    def upsert_batch(batch_df: DataFrame, snapshot: Snapshot) -> None:
        incoming_df = get_valid_jobs(batch_df)
        existing_df = _read_all_versions(snapshot)
        rejected_df = filter_new_rows(
            refused_jobs(batch_df).dropDuplicates(["load_seq"]),
            snapshot,
            "refused_jobs",
            "load_seq",
        )
        write_tasks = {
            "changes": partial(
                snapshot.append, "job_changes", get_latest_versions(incoming_df)
            ),
            "refused": partial(snapshot.append, "refused_jobs", rejected_df),
        }
        if "category_summary" in snapshot:
            write_tasks["summary"] = partial(
                _update_category_summary, snapshot, existing_df, incoming_df
            )
        run_concurrently(snapshot.spark, **write_tasks)
        if len(snapshot.folders("job_changes")) >= batches_per_base:
            snapshot.replace("base_jobs", _read_latest_versions(snapshot))
            snapshot.clear("job_changes")
            if "category_summary" in snapshot:
                compact_membership_log(snapshot)

    return start_publishing(staged, out_dir, upsert_batch, every)


def read_current_jobs(snapshot: Snapshot) -> DataFrame:
    """Return the jobs table as of the snapshot's last batch."""
    return _read_latest_versions(snapshot).drop("load_seq")


def _update_category_summary(
    snapshot: Snapshot, earlier: DataFrame, incoming: DataFrame
) -> None:
    """Retract the previous versions of the affected jobs and add their latest versions. Stale rows net to zero."""
    before_df = get_latest_versions(filter_by_batch_keys(earlier, incoming, "job_id"))
    after_df = get_latest_versions(before_df.unionByName(incoming))
    apply_summary_deltas(
        snapshot,
        materialize(
            compute_summary_deltas(after_df, 1).unionByName(
                compute_summary_deltas(before_df, -1)
            )
        ),
    )


def _read_all_versions(snapshot: Snapshot) -> DataFrame:
    base_df = snapshot["base_jobs"]
    return (
        base_df.unionByName(snapshot["job_changes"])
        if snapshot.folders("job_changes")
        else base_df
    )


def _read_latest_versions(snapshot: Snapshot) -> DataFrame:
    """Return the latest version of each job, deduplicating only the jobs that appear in `job_changes`."""
    if not snapshot.folders("job_changes"):
        return snapshot["base_jobs"]
    changes_df = snapshot["job_changes"]
    unchanged_df = snapshot["base_jobs"].join(changes_df, "job_id", "left_anti")
    return unchanged_df.unionByName(
        get_latest_versions(
            filter_by_batch_keys(_read_all_versions(snapshot), changes_df, "job_id")
        )
    )
