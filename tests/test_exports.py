"""Tests for CSV exports, using synthetic edge-case strings."""

import csv
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobloom import schemas
from jobloom.errors import IntegrityError
from jobloom.plans import stages
from jobloom.plans.dashboard import load_dashboard_model
from jobloom.plans.workspace import Workspace
from jobloom.sources.typed_csv import read_csv, write_csv
from tests.support import assert_same_rows, create_df, to_dicts


def read_csv_in_file_order(directory):
    """Read a directory's CSV files in filename order using the standard library's `csv` module."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "ក🙂",
        "\N{BYTE ORDER MARK}",
        "\0",
    ]
    rows = [
        {name: "".join(rng.choices(fragments, k=rng.randint(1, 6))) for name in "abc"}
        for _ in range(3000)
    ]
    schema = schemas.table(**dict.fromkeys("abc", schemas.TEXT))
    assert write_csv(create_df(spark, schema, rows), str(tmp_path / "t")) == len(rows)
    assert_same_rows(read_csv(spark, str(tmp_path / "t"), schema), rows)
    assert_same_rows(read_csv_in_file_order(tmp_path / "t"), rows)


def test_csv_round_trip_preserves_numbers_dates_and_timestamps(spark, tmp_path):
    schema = schemas.table(
        text=schemas.TEXT,
        number=schemas.DOUBLE,
        day=schemas.DATE,
        instant=schemas.TIMESTAMP,
    )
    timestamp = datetime(2025, 11, 2, 9, 30, 1, 999999, tzinfo=UTC)
    row = {"text": "", "number": 1e22 / 3, "day": date(1, 1, 1), "instant": timestamp}
    write_csv(create_df(spark, schema, [row, {}]), str(tmp_path / "t"))
    expected = [
        row | {"text": None, "instant": timestamp.replace(microsecond=0)},
        dict.fromkeys(row),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path / "t"), schema), expected)


def test_dashboard_rejects_duplicate_job_ids(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    jobs_df = create_df(spark, schemas.CLEANED_JOBS, [{"job_id": "a"}] * 2)
    stages.export(workspace, jobs_df, create_df(spark, schemas.NAMED_PAIRS, []))
    with pytest.raises(IntegrityError, match="jobs.job_id"):
        load_dashboard_model(workspace)
