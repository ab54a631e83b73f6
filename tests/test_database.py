"""Tests for the database load, using embedded Derby in the test JVM. All rows and credentials are synthetic."""

from datetime import date

import duckdb
import pyarrow as pa
import pytest

from jobloom import schemas
from jobloom.errors import ConfigurationError
from jobloom.model import Model
from jobloom.operators.summaries import publish_views
from jobloom.plans.maintenance import load_database
from jobloom.sources.database import Database
from jobloom.sources.tables import DataFolder
from tests.support import create_df, to_sorted_tuples


def model(spark, jobs, skills, job_skills):
    return Model(
        create_df(
            spark, schemas.STORED_JOBS, [{"job_title": "Cook"} | job for job in jobs]
        ),
        spark.createDataFrame(skills, schemas.STORED_SKILLS),
        spark.createDataFrame(job_skills, schemas.STORED_PAIRS),
    )


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_job_deletion_cascades_to_job_skills(spark, database):
    load_database(
        database,
        model(
            spark,
            [{"job_id": "a"}, {"job_id": "b"}],
            [(7, "Git")],
            [("a", 7), ("b", 7)],
        ),
    )
    database.execute(["DELETE FROM jobs WHERE job_id = 'a'"])
    assert to_sorted_tuples(database.read("job_skills")) == [("b", 7)]


def test_load_adds_missing_columns_to_existing_jobs_table(spark, database):
    database.execute(
        [database.dialect.definitions()["jobs"].replace("job_category CLOB,", "")]
    )
    load_database(
        database, model(spark, [{"job_id": "a", "job_category": "Food"}], [], [])
    )
    assert to_sorted_tuples(database.read("jobs"), "job_id", "job_category") == [
        ("a", "Food")
    ]


def test_load_replaces_existing_views(spark, database):
    database.ensure_schema()
    database.execute(
        [
            "DROP VIEW source_summary",
            "CREATE VIEW source_summary AS SELECT job_id FROM jobs",
        ]
    )
    load_database(database, model(spark, [{"job_id": "a"}], [], []))
    assert to_sorted_tuples(
        database.read("source_summary"), "source_name", "job_count"
    ) == [(None, 1)]


def test_embedded_database_requires_local_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(
        "jobloom.sources.database.new_shared_dir", lambda *_: "hdfs://cluster/scratch"
    )
    with pytest.raises(ConfigurationError, match="local shared folder"):
        Database.embedded(spark)


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    """Return the stored model plus two jobs whose text fields differ only by a trailing space."""
    text_columns = (
        "job_title",
        "job_category",
        "company_name",
        "location",
        "source_name",
    )
    padded_jobs_df = create_df(
        spark,
        schemas.STORED_JOBS,
        [dict.fromkeys(("job_id", *text_columns), text) for text in ("x", "x ")],
    )
    base_model = DataFolder(spark, small_dir).model()
    return Model(
        base_model.jobs.union(padded_jobs_df), base_model.skills, base_model.pairs
    )
