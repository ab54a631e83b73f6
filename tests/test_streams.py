"""Tests for the streaming jobs under out-of-order and duplicate input, restarts and crashes."""

import random
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobloom import schemas
from jobloom.markets.cambodia import VOCABULARY
from jobloom.queries import collection, streams
from jobloom.sources.snapshots import Snapshot
from jobloom.sources.tables import DataFolder
from jobloom.streaming import crawl, jobs_table
from jobloom.streaming.batches import (
    read_parquet_stream,
    filter_by_batch_keys,
    replay_table,
    start_publishing,
)
from jobloom.streaming.category_summary import read_category_summary
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    run_sql,
    read_input_rows,
    to_sorted_tuples,
)


@pytest.fixture
def data(spark, small_dir):
    return DataFolder(spark, small_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each list of rows as an input file, run the query until all input is processed, and return its snapshot."""
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "output")
    input_dir.mkdir()

    def run(start_query, schema, *batches):
        for rows in batches:
            pq.write_table(
                create_arrow_table(schema, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        start_query(
            read_parquet_stream(spark, str(input_dir), schema, files_per_batch=1),
            out_dir=out_dir,
        ).awaitTermination()
        return Snapshot(spark, out_dir)

    return run


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch, deliver):
    """Like `deliver`, but inject a failure just before or just after the query publishes a batch."""
    original_publish = Snapshot.publish

    def failing_publish(snapshot, tag=None):
        if request.param == "after":
            original_publish(snapshot, tag)
        raise InterruptedError

    def run(*args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Snapshot, "publish", failing_publish)
            deliver(*args)

    return run


def split_round_robin(rows):
    rows = random.Random(4).sample(rows, len(rows))
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize("batch_rows", [10, 3_000_000])
def test_filter_by_batch_keys_handles_small_and_large_batches(spark, batch_rows):
    batch_df = spark.range(batch_rows).selectExpr("id % 3 AS id")
    assert to_sorted_tuples(
        filter_by_batch_keys(spark.range(2, 6), batch_df, "id")
    ) == [(2,)]


def count_shuffled_rows(node):
    metric = node.metrics().get("shuffleRecordsWritten")
    children = (node.children().apply(n) for n in range(node.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(count_shuffled_rows, children)
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_batch_shuffle_size_does_not_grow_with_history(
    spark, with_settings, monkeypatch
):
    monkeypatch.setattr("jobloom.streaming.batches.BROADCAST_BYTES", 0)
    shuffled_row_counts = []
    with with_settings({"spark.sql.adaptive.enabled": "false"}):
        for history_size in (300_000, 3_000_000):
            count_df = (
                filter_by_batch_keys(
                    spark.range(history_size), spark.range(0, 300_000, 10), "id"
                )
                .groupBy()
                .count()
            )
            assert count_df.collect() == [(30_000,)]
            shuffled_row_counts.append(
                count_shuffled_rows(count_df._jdf.queryExecution().executedPlan())
            )
    assert 0 < shuffled_row_counts[1] < 1.01 * shuffled_row_counts[0]


def test_cleaning_updates_state_incrementally_and_leaves_session_conf_unchanged(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    original_conf = spark.conf.getAll
    state_metrics = []
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    for start, end in pairwise([0, 500, 600, 5600, 5700]):
        raw_rows = [
            {"ingest_seq": n, "job_id": str(n), "job_title": f"Cook {n}"}
            for n in range(start, end)
        ]
        create_df(spark, schemas.RAW_JOBS, raw_rows).write.mode("append").parquet(
            input_dir
        )
        query = crawl.start_cleaning(
            read_parquet_stream(spark, input_dir, schemas.RAW_JOBS),
            VOCABULARY,
            str(tmp_path / "out"),
        )
        query.awaitTermination()
        state_metrics.append(
            [
                (state.numRowsUpdated, state.numRowsTotal - end)
                for state in query.lastProgress.stateOperators
            ]
        )
    assert state_metrics[1] == state_metrics[3] == [(100, 0), (100, 0)]
    assert spark.conf.getAll == original_conf


def test_replay_emits_each_row_once_in_ascending_batches(spark, tmp_path):
    batches = []
    start_query = partial(
        start_publishing,
        out_dir=str(tmp_path / "out"),
        apply=lambda batch_df, _: batches.append(to_sorted_tuples(batch_df)),
    )
    replay_table(
        spark.range(-50, 50).repartition(4), "id", str(tmp_path / "inbox"), start_query
    )
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == [(n,) for n in range(-50, 50)]


def test_streaming_page_ingest_matches_batch_output(spark, data_dir):
    assert_same_rows(
        streams.stream_page_ingest(spark, data_dir),
        collection.pages_to_raw_jobs(spark, data_dir),
    )


def test_each_page_is_ingested_exactly_once(spark, data, deliver, crash):
    start_query = partial(
        crawl.start_page_ingest,
        profiles=data["source_profiles"],
        vocabulary=data.vocabulary(),
    )
    pages = read_input_rows(data.path, "listing_pages")
    first, second, third = split_round_robin(pages * 2)
    deliver(start_query, schemas.LISTING_PAGES, first)
    crash(start_query, schemas.LISTING_PAGES, second)
    tables = deliver(start_query, schemas.LISTING_PAGES, third)
    assert_same_rows(
        tables["postings"].drop("source_rank"),
        collection.pages_to_raw_jobs(spark, data.path),
    )
    assert to_sorted_tuples(tables["pages"], "page_id") == sorted(
        {(page["page_id"],) for page in pages}
    )


def test_arrow_batch_size_is_bounded_for_large_input(deliver):
    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"pages": [batch.num_rows], "bytes": [batch.nbytes]})
            for batch in batches
        )

    def start_query(pages_df, out_dir):
        sizes_df = pages_df.mapInArrow(measure_batch_sizes, "pages long, bytes long")
        return start_publishing(
            sizes_df,
            out_dir,
            lambda batch_df, snapshot: snapshot.append("sizes", batch_df),
        )

    # These pages are synthetic test data.
    tables = deliver(
        start_query,
        schemas.LISTING_PAGES,
        [{"page_id": n, "html": "x" * 100_000} for n in range(200)],
    )
    row_counts, byte_sizes = zip(*to_sorted_tuples(tables["sizes"]), strict=True)
    assert sum(row_counts) == 200
    assert max(byte_sizes) < 3 * 2**20


def test_page_ingest_parses_and_deduplicates_in_one_arrow_pass(
    spark, data, tmp_path, monkeypatch
):
    # These duplicates are synthetic test data.
    duplicate_pages = [
        {"page_id": 1, "scraped_at": datetime(2026, 3, day, tzinfo=UTC)}
        for day in (2, 1, 3)
    ]
    pq.write_table(
        create_arrow_table(schemas.LISTING_PAGES, duplicate_pages),
        tmp_path / "pages.parquet",
    )
    monkeypatch.setattr("jobloom.operators.cards.spread", lambda pages_df: pages_df)
    monkeypatch.setattr(crawl, "start_publishing", lambda df, *_: df)
    deduplicated_df = crawl.start_page_ingest(
        spark.read.parquet(str(tmp_path)), data["source_profiles"], VOCABULARY, ""
    )
    assert (
        deduplicated_df._jdf.queryExecution().analyzed().toString().count("MapInArrow")
        == 1
    )
    assert to_sorted_tuples(deduplicated_df, "page_id", "scraped_at") == [
        (1, duplicate_pages[1]["scraped_at"])
    ]


def test_cleaning_keeps_separate_state_for_job_ids_and_duplicate_keys(deliver, crash):
    def build_rows(*records):
        return [
            {"ingest_seq": seq, "job_id": job_id, "job_title": title}
            for seq, job_id, title in records
        ]

    start_query = partial(crawl.start_cleaning, vocabulary=VOCABULARY)
    deliver(
        start_query,
        schemas.RAW_JOBS,
        build_rows((3, "b", "Cook"), (2, "a", "Nurse"), (1, "a", "Cook")),
    )
    crash(
        start_query, schemas.RAW_JOBS, build_rows((4, "b", "Teller"), (5, "c", "Nurse"))
    )
    tables = deliver(
        start_query,
        schemas.RAW_JOBS,
        build_rows((6, "d", "Teller"), (7, "e", "nurse"), (8, "c", "Guard")),
    )
    assert to_sorted_tuples(tables["jobs"], "job_id", "job_title") == [
        ("a", "Cook"),
        ("c", "Nurse"),
        ("d", "Teller"),
    ]


def test_running_query_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "output")
    input_dir.mkdir()
    query = crawl.start_cleaning(
        read_parquet_stream(spark, str(input_dir), schemas.RAW_JOBS),
        VOCABULARY,
        out_dir,
        every="1 second",
    )
    try:
        create_df(
            spark, schemas.RAW_JOBS, [{"ingest_seq": 1, "job_id": "a"}]
        ).write.mode("append").parquet(str(input_dir))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_tuples(Snapshot(spark, out_dir)["jobs"], "job_id") == [("a",)]


def test_daily_source_counts_are_exactly_once_and_include_late_data(
    data, deliver, crash
):
    first, second, third = split_round_robin(read_input_rows(data.path, "raw_jobs"))
    counts_df = deliver(crawl.start_daily_source_counts, schemas.RAW_JOBS, first)[
        "daily_source_counts"
    ]
    assert sum(
        count for (count,) in to_sorted_tuples(counts_df, "sighting_count")
    ) == len(first)
    crash(crawl.start_daily_source_counts, schemas.RAW_JOBS, second)
    tables = deliver(crawl.start_daily_source_counts, schemas.RAW_JOBS, third)
    assert_same_rows(
        tables["daily_source_counts"], run_sql("stream_daily_source_counts", data.path)
    )


def test_upsert_handles_out_of_order_input_across_compactions(data, deliver, crash):
    start_query = partial(
        jobs_table.start_jobs_upsert,
        stored=data["stored_jobs"],
        summarise=True,
        batches_per_base=2,
    )
    invalid_row = {"load_seq": -1, "job_id": "untitled"}
    first, second, third = split_round_robin(
        read_input_rows(data.path, "staged_jobs") * 2
    )
    deliver(start_query, schemas.STAGED_JOBS, [*first, invalid_row, invalid_row])
    crash(start_query, schemas.STAGED_JOBS, second)
    tables = deliver(start_query, schemas.STAGED_JOBS, [*third, invalid_row])
    assert_same_rows(
        jobs_table.read_current_jobs(tables), run_sql("upsert_jobs", data.path)
    )
    assert_same_rows(
        read_category_summary(tables), run_sql("stream_category_summary", data.path)
    )
    assert to_sorted_tuples(
        tables["refused_jobs"].filter("load_seq = -1"), "reason"
    ) == [("null_job_title",)]


def test_upsert_removes_job_from_old_category_and_ignores_stale_update(spark, deliver):
    base_row = {"job_id": "a", "job_title": "Cook"}
    stored_df = create_df(
        spark,
        schemas.STORED_JOBS,
        [base_row | {"job_category": "Old", "company_name": "Acme"}],
    )
    start_query = partial(
        jobs_table.start_jobs_upsert,
        stored=stored_df,
        summarise=True,
        batches_per_base=1,
    )
    deliver(
        start_query,
        schemas.STAGED_JOBS,
        [base_row | {"load_seq": -5, "location": "Kep", "salary_avg": 416.665}],
    )
    tables = deliver(
        start_query,
        schemas.STAGED_JOBS,
        [base_row | {"load_seq": -9, "job_category": "Late"}],
    )
    assert to_sorted_tuples(read_category_summary(tables)) == [(None, 1, 0, 1, 416.67)]
    assert tables.row_count("category_members") == 1
    assert to_sorted_tuples(
        jobs_table.read_current_jobs(tables), "job_id", "job_category"
    ) == [("a", None)]
