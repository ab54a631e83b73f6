"""Tests for snapshots and data model maintenance jobs. Job records built here are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, nullif, raise_error

from jobloom import schemas
from jobloom.errors import IntegrityError, LoadError, MissingInputError
from jobloom.model import Model
from jobloom.operators.cleaning import clean_postings
from jobloom.operators.merging import (
    migrate_jobs_schema,
    match_existing_postings,
    upsert,
)
from jobloom.plans import maintenance
from jobloom.plans.workspace import Workspace
from jobloom.queries import loading
from jobloom.sources.snapshots import Snapshot
from jobloom.sources.tables import DataFolder
from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    to_dicts,
    run_sql,
    to_sorted_tuples,
)


def create_staged_df(spark, *rows):
    return create_df(
        spark,
        schemas.STAGED_JOBS,
        [{"load_seq": n, "job_title": "Cook"} | row for n, row in enumerate(rows)],
    )


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.NAMED_PAIRS)


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a new Snapshot at the same root, simulating a separate job or reader."""
    return lambda: Snapshot(spark, str(tmp_path))


@pytest.fixture
def data(spark, small_dir):
    return DataFolder(spark, small_dir)


def test_changes_are_invisible_until_published_and_readers_have_snapshot_isolation(
    spark, opened
):
    writer = opened()
    writer.replace("numbers", spark.range(2))
    with pytest.raises(MissingInputError):
        opened()["numbers"]
    writer.publish()

    reader = opened()
    writer.replace("numbers", spark.range(5, 6))
    writer.append("numbers", spark.range(7, 8))
    writer.publish()
    assert to_sorted_tuples(reader["numbers"]) == [(0,), (1,)]
    assert to_sorted_tuples(opened()["numbers"]) == [(5,), (7,)]
    assert [
        to_sorted_tuples(spark.read.parquet(folder))
        for folder in opened().superseded_folders()
    ] == [[(0,), (1,)]]


def test_compaction_merges_small_folders_and_keeps_large_ones(spark, opened):
    snapshot = opened()
    for start, end in [(0, 100), (100, 101), (101, 102), (102, 104)]:
        snapshot.append("numbers", spark.range(start, end))
    largest_folder = next(iter(snapshot.folders("numbers")))
    snapshot.merge_small_folders(most=3)
    assert sorted(snapshot.folders("numbers").values()) == [4, 100]
    assert largest_folder in snapshot.folders("numbers")
    assert to_sorted_tuples(snapshot["numbers"]) == [(n,) for n in range(104)]


def test_second_concurrent_writer_fails_to_publish(opened):
    first_writer, second_writer = opened(), opened()
    first_writer.publish()
    with pytest.raises(LoadError):
        second_writer.publish()


def test_refresh_quarantines_invalid_rows_and_preserves_skill_ids(spark, opened):
    jobs_df = create_staged_df(
        spark,
        {"job_id": "a", "salary_min": 1.0},
        {"job_id": "a", "salary_min": 416.665, "salary_max": float("nan")},
        {"job_id": "a", "salary_max": 1e10},
        {"job_id": "b", "job_title": None},
        {},
    )
    pairs_df = pairs(spark, ("a", "Zed"), ("a", "Zed"), ("a", None), ("b", "Git"))
    maintenance.refresh_model(opened(), jobs_df, pairs_df, ["SQL", "Git"])
    snapshot = opened()
    assert to_sorted_tuples(snapshot["jobs"], "job_id", "salary_min", "salary_max") == [
        ("a", Decimal("416.67"), None)
    ]
    assert to_sorted_tuples(snapshot["job_skills"]) == [("a", 3)]
    assert to_sorted_tuples(snapshot["refused_jobs"], "reason") == [
        ("null_job_id",),
        ("null_job_title",),
        ("salary_out_of_range",),
    ]
    assert to_sorted_tuples(snapshot["refused_pairs"], "job_id", "reason") == [
        ("a", "null_in_pair"),
        ("b", "unknown_job"),
    ]

    maintenance.refresh_model(
        opened(),
        create_staged_df(spark, {"job_id": "c"}),
        pairs(spark, ("c", "Abc")),
        ["Git"],
    )
    assert to_sorted_tuples(opened()["skills"]) == [
        (1, "SQL"),
        (2, "Git"),
        (3, "Zed"),
        (4, "Abc"),
    ]
    assert to_sorted_tuples(opened()["job_skills"]) == [("c", 4)]


def test_refresh_failing_midway_preserves_previous_model(spark, opened):
    maintenance.refresh_model(
        opened(),
        create_staged_df(spark, {"job_id": "a"}),
        pairs(spark, ("a", "Git")),
        [],
    )
    failing_df = pairs(spark, ("b", "SQL")).withColumn(
        "job_id", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        maintenance.refresh_model(
            opened(), create_staged_df(spark, {"job_id": "b"}), failing_df, []
        )
    assert to_sorted_tuples(opened().model().links("job_title")) == [
        ("a", 1, "Cook", "Git")
    ]
    assert to_sorted_tuples(opened()["skills"]) == [(1, "Git")]


def test_merge_is_idempotent(data, opened):
    model, skill_names = data.model(), data.vocabulary().skill_names
    results = []
    for _ in range(2):
        maintenance.upsert_jobs(opened(), model.jobs, data["staged_jobs"])
        maintenance.merge_skills(
            opened(), model.skills, skill_names, data["staged_job_skills"]
        )
        merged_model = Model(opened()["jobs"], opened()["skills"], model.pairs)
        added_count = (
            maintenance.merge_pairs(opened(), merged_model, data["staged_job_skills"])
            .filter("added")
            .count()
        )
        model = opened().model()
        results.append(
            (
                added_count,
                [
                    to_sorted_tuples(table)
                    for table in (model.jobs, model.skills, model.pairs)
                ],
            )
        )
    assert results[0][0] > results[1][0] == 0
    assert results[0][1] == results[1][1]


def test_append_is_idempotent(data, opened):
    cleaned_df = clean_postings(data["raw_jobs"], data.vocabulary())
    new_count = (
        maintenance.append_new_jobs(opened(), data["stored_jobs"], cleaned_df)
        .filter("status = 'new'")
        .count()
    )
    assert (
        opened().row_count("jobs")
        == data["stored_jobs"].count() + new_count
        > new_count
        > 0
    )
    assert (
        maintenance.append_new_jobs(opened(), opened()["jobs"], cleaned_df)
        .filter("status = 'new'")
        .isEmpty()
    )
    assert opened().row_count("jobs") == data["stored_jobs"].count() + new_count


def generate_incompressible_jobs(spark, start, end):
    """Generate jobs with sequential IDs and incompressible 2,048-character descriptions."""
    description_expr = "array_join(transform(sequence(1, 32), n -> sha2(id || '/' || n, 256)), '') AS job_description"
    return migrate_jobs_schema(
        spark.range(start, end).selectExpr(
            "string(id) AS job_id", "'Cook ' || id AS job_title", description_expr
        )
    )


def test_upsert_does_not_shuffle_descriptions_of_unchanged_jobs(spark, shuffled):
    incoming_df = generate_incompressible_jobs(spark, 1990, 2010).withColumn(
        "location", lit("Kep")
    )
    merged_df = upsert(
        generate_incompressible_jobs(spark, 0, 2000), incoming_df
    ).checkpoint()
    assert to_sorted_tuples(merged_df, "job_id", "location") == sorted(
        (str(n), "Kep" if n >= 1990 else None) for n in range(2010)
    )
    assert 0 < shuffled("shuffleBytesWritten") < 0.1 * 2000 * 2048


def test_matching_postings_does_not_shuffle_descriptions_of_new_postings(
    spark, shuffled, monkeypatch
):
    # Checkpoint the intermediate tables so their shuffles are included in the metrics.
    monkeypatch.setattr(
        "jobloom.operators.merging.materialize_columns",
        lambda df: df.checkpoint(),
        raising=False,
    )
    stored_df = generate_incompressible_jobs(spark, 0, 3).replace(
        {"1": "other"}, subset="job_id"
    )
    cleaned_df = generate_incompressible_jobs(spark, 0, 2000).withColumn(
        "job_id", nullif("job_id", lit("2"))
    )
    result_df = match_existing_postings(cleaned_df, stored_df).checkpoint()
    matched_rows = to_sorted_tuples(
        result_df.filter("status != 'new'"), "job_id", "status", "stored_job_id"
    )
    assert matched_rows == [
        ("0", "known_id", "0"),
        ("1", "known_posting", "other"),
        (None, "known_posting", "2"),
    ]
    assert_same_rows(result_df[cleaned_df.columns], cleaned_df)
    assert 0 < shuffled("shuffleBytesWritten") < 0.1 * 2000 * 2048


def test_valid_pairs_are_shuffled_as_one_row_per_job(spark, shuffled):
    skills_df = spark.range(20).selectExpr("id AS skill_id", "string(id) AS skill_name")
    pairs_df = spark.range(4000).selectExpr(
        "string(id DIV 20) AS job_id", "id % 20 AS skill_id"
    )
    valid_df = (
        Model(generate_incompressible_jobs(spark, 1, 200), skills_df, pairs_df)
        .with_valid_pairs()
        .pairs.checkpoint()
    )
    assert to_sorted_tuples(valid_df) == to_sorted_tuples(
        pairs_df.filter("job_id != '0'")
    )
    assert 0 < shuffled("shuffleRecordsWritten") < 1000


def test_schema_migration_resolves_columns_by_name_and_is_idempotent(data):
    legacy_df = data["legacy_jobs"]
    migrated_df = migrate_jobs_schema(legacy_df.select(*reversed(legacy_df.columns)))
    assert migrated_df.dtypes == data["stored_jobs"].dtypes
    assert_same_rows(
        migrate_jobs_schema(migrated_df).select(*legacy_df.columns), legacy_df
    )


def test_steps_sharing_a_workspace_preserve_rows_and_referential_integrity(
    spark, small_dir, tmp_path
):
    steps = (
        loading.refresh_snapshot,
        loading.upsert_jobs,
        loading.append_new_postings,
        loading.merge_skill_dimension,
        loading.merge_job_skills,
        loading.evolve_jobs_schema,
        loading.cascade_delete,
    )
    before = [set(), set(), set()]
    for step in steps:
        step(spark, small_dir, str(tmp_path))
        model = Workspace(spark, str(tmp_path)).snapshot().model()
        job_ids, skills, job_skills = after = [
            set(to_sorted_tuples(table))
            for table in (model.jobs[["job_id"]], model.skills, model.pairs)
        ]
        assert all(
            old >= new if step is loading.cascade_delete else old <= new
            for old, new in zip(before, after, strict=True)
        )
        assert job_skills and all(
            (job_id,) in job_ids and skill_id in dict(skills)
            for job_id, skill_id in job_skills
        )
        before = after


def test_orphan_pairs_are_quarantined_on_bootstrap_and_rejected_on_publish(
    spark, opened
):
    jobs_df = create_df(
        spark, schemas.STORED_JOBS, [{"job_id": "a", "job_title": "Cook"}]
    )
    pairs_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("gone", 1)], schemas.STORED_PAIRS
    )
    maintenance.bootstrap_model(
        opened(),
        Model(
            jobs_df,
            spark.createDataFrame([(1, "Git")], schemas.STORED_SKILLS),
            pairs_df,
        ),
    )
    assert to_sorted_tuples(opened()["orphan_pairs"]) == [
        ("a", 2, "unknown_skill"),
        ("gone", 1, "unknown_job"),
    ]

    invalid_snapshot = opened()
    invalid_snapshot.replace("jobs", jobs_df.limit(0))
    with pytest.raises(IntegrityError, match="1 pairs lack"):
        maintenance.publish_model(invalid_snapshot)
    assert to_sorted_tuples(opened().model().links()) == [("a", 1, "Git")]


def test_maintain_model_matches_six_step_sql_reference(spark, data_dir):
    tables = {"stored_jobs": run_sql("evolve_jobs_schema", data_dir)}
    tables["stored_jobs"] = run_sql("upsert_jobs", data_dir, **tables)
    tables["stored_skills"] = run_sql(
        "merge_skill_dimension", data_dir, **tables
    ).drop_columns("origin")
    pair_rows = to_dicts(run_sql("merge_job_skills", data_dir, **tables))

    new_job_ids = {
        row["job_id"]
        for row in to_dicts(run_sql("append_new_postings", data_dir, **tables))
        if row["status"] == "new"
    }
    appended_jobs = [
        job | {"load_seq": 1}
        for job in to_dicts(run_sql("clean_postings", data_dir))
        if job["job_id"] in new_job_ids
    ]
    rules = DataFolder(spark, data_dir).vocabulary().skill
    skill_id_by_name = dict(
        to_sorted_tuples(tables["stored_skills"], "skill_name", "skill_id")
    )
    for job in appended_jobs:
        text = " ".join(
            job[name] or ""
            for name in ("job_title", "job_category", "job_description", "skills")
        )
        pair_rows += [
            {"job_id": job["job_id"], "skill_id": skill_id_by_name[skill]}
            for skill in brute_force.match_skills(text, rules)
        ]
    tables["stored_jobs"] = run_sql(
        "upsert_jobs",
        **tables,
        staged_jobs=create_arrow_table(schemas.STAGED_JOBS, appended_jobs)
    )
    tables["stored_job_skills"] = create_arrow_table(schemas.STORED_PAIRS, pair_rows)

    actual_df = loading.maintain_model(spark, data_dir)
    skill_ids_by_job = dict(
        to_sorted_tuples(
            run_sql("cascade_delete", data_dir, **tables), "job_id", "skill_ids"
        )
    )
    jobs = to_dicts(tables["stored_jobs"].select(actual_df.columns[:-1]))
    assert_same_rows(
        actual_df,
        [
            job | {"skill_ids": skill_ids_by_job[job["job_id"]]}
            for job in jobs
            if job["job_id"] in skill_ids_by_job
        ],
    )
