"""Shared streaming helpers: file sources, exactly-once micro-batch processing, deduplication and table replay.

These jobs never drop late data, so no watermark evicts their state. Previously seen keys are kept on disk in
Spark's RocksDB state store, where each micro-batch looks up only its own keys.
"""

import json
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobloom.distribute import (
    BROADCAST_BYTES,
    estimate_size_bytes,
    apply_bloom_filter,
    get_num_partitions,
)
from jobloom.sources.snapshots import Snapshot
from jobloom.storage import Location

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limit Arrow batches sent to Python workers to roughly this size, regardless of row width or input volume.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

# Number of hash buckets per task in `deduplicate_stream`. Buckets are sorted one at a time.
PIECES_PER_TASK = 16

# Pickle this module by value so that executors can run its Arrow functions without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `input_dir` as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def start_publishing(
    stream: DataFrame,
    out_dir: str,
    apply: Callable[[DataFrame, Snapshot], object],
    every: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply` on each micro-batch and atomically commits to the snapshot in `out_dir`.

    `every` is the trigger interval, e.g. `"1 minute"`. Without it, the query processes all available data and
    stops. A micro-batch replayed after a restart is skipped if it was already published. The query runs in an
    isolated session, and `state_partitions` defaults to the number of shuffle partitions at its first start.
    """
    checkpoint_dir = f"{out_dir}/checkpoint"
    snapshot = Snapshot(stream.sparkSession, out_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Location(snapshot.spark, f"{checkpoint_dir}/metadata").first_line()
        )["id"]
        tag = f"{query_id}/{batch_id}"
        if snapshot.tag == tag:
            # Spark only commits a micro-batch's state once its rows are consumed, so write them to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        apply(batch_df, snapshot)
        snapshot.merge_small_folders()
        snapshot.publish(tag)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    settings = STATE_STORE_SETTINGS | ARROW_SETTINGS | partition_settings
    writer = (
        _with_isolated_session(stream, settings)
        .writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def deduplicate_arrow_rows(
    rows: pa.Table | pa.RecordBatch, key: str, order: str
) -> pa.Table | pa.RecordBatch:
    """Return the first row for each `key` in an Arrow table or record batch, sorted by `order`."""
    sort_indices = pc.sort_indices(rows[order])
    sorted_keys = rows[key].take(sort_indices)
    return rows.take(sort_indices.take(pc.index_in(sorted_keys.unique(), sorted_keys)))


def deduplicate_stream(
    stream: DataFrame, key: str, order: str, thinned: bool = False
) -> DataFrame:
    """Keep the first row for each `key`, assuming that micro-batches arrive sorted by the `order` column.

    `dropDuplicates` keeps an arbitrary row within a micro-batch, and streams do not support ranking windows. Each
    micro-batch is therefore deduplicated with Arrow first: before the shuffle to limit skew from hot keys, and
    again after it. Set `thinned` if the upstream step already applies `deduplicate_arrow_rows`, to skip the
    pre-shuffle pass and avoid a second Python worker per task.
    """

    def deduplicate(rows: pa.Table) -> pa.Table:
        return deduplicate_arrow_rows(rows, key, order)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(deduplicate, batches)

    num_buckets = PIECES_PER_TASK * get_num_partitions(stream.sparkSession)
    pre_deduped_df = (
        stream if thinned else stream.mapInArrow(deduplicate_batches, stream.schema)
    )
    bucketed_df = pre_deduped_df.withColumn(
        "_piece", pmod(xxhash64(key), lit(num_buckets))
    )
    # Spark passes timestamps to Arrow in the session time zone, but only accepts them back in UTC.
    arrow_schema = to_arrow_schema(bucketed_df.schema)
    deduped_df = bucketed_df.groupBy("_piece").applyInArrow(
        lambda rows: deduplicate(rows).cast(arrow_schema), bucketed_df.schema
    )
    return deduped_df.drop("_piece").dropDuplicates([key])


def filter_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join `history_df` to the batch's keys. History is filtered before any shuffle, whatever the batch size."""
    keys_df = batch_df.select(key)
    if estimate_size_bytes(batch_df) <= BROADCAST_BYTES:
        return history_df.join(broadcast(keys_df), key, "left_semi")
    return apply_bloom_filter(history_df, key, keys_df).join(
        keys_df.distinct(), key, "left_semi"
    )


def filter_new_rows(
    batch_df: DataFrame, snapshot: Snapshot, table: str, key: str
) -> DataFrame:
    """Return the batch rows whose key is not yet in the snapshot's table. Keys must be unique within the batch."""
    if table not in snapshot:
        return batch_df
    return batch_df.join(
        filter_by_batch_keys(snapshot[table].select(key), batch_df, key),
        key,
        "left_anti",
    ).select(*batch_df.columns)


def replay_table(
    df: DataFrame,
    order: str,
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay a stored table through a streaming job to backfill its output.

    Rows are written unchanged to `input_dir` in chunks covering ascending ranges of the integer column `order`.
    The query is restarted for each chunk, as it would be by a scheduler.
    """
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = df.agg(percentile_approx(order, quantiles, 100)).first()[0] or []
    for lower, upper in pairwise([None, *sorted(set(upper_bounds))[:-1], None]):
        chunk_df = df if lower is None else df.where(col(order) > lower)
        chunk_df = chunk_df if upper is None else chunk_df.where(col(order) <= upper)
        chunk_df.write.mode("append").parquet(input_dir)
        start_query(
            read_parquet_stream(df.sparkSession, input_dir, df.schema)
        ).awaitTermination()


def _with_isolated_session(stream: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Rebind the stream to a copy of its session with `settings` applied, so that other jobs are unaffected."""
    parent_session = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = parent_session.newSession()
    for name, value in (parent_session.conf.getAll | settings).items():
        if (
            isolated_session.conf.isModifiable(name)
            or isolated_session.conf.get(name, None) is None
        ):
            isolated_session.conf.set(name, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
