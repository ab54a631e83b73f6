"""End-to-end pipeline tests: outputs, run options, and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, when

from jobloom import schemas
from jobloom.errors import ConfigurationError, MissingInputError
from jobloom.markets.cambodia import VOCABULARY
from jobloom.operators.collection import CollectionSettings
from jobloom.plans import stages
from jobloom.plans.run import run_stages
from jobloom.plans.workspace import SOURCE_REPORT, Workspace
from jobloom.sources.database import Database
from jobloom.sources.tables import DataFolder
from tests import brute_force
from tests.support import create_arrow_table, to_dicts, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return DataFolder(spark, small_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


def collect_exports(workspace):
    return {name: to_sorted_tuples(workspace.export(name)) for name in schemas.EXPORTS}


@pytest.fixture(scope="module")
def uninterrupted(spark, data, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("uninterrupted")))
    run_stages(workspace, data.vocabulary(), raw_jobs=data["raw_jobs"], skip_load=True)
    return collect_exports(workspace)


def expected_jobs_with_skills(data, ordered_postings):
    """Yield each job from the reference cleaning SQL, paired with its skills from the brute-force matcher."""
    raw_table = create_arrow_table(
        schemas.RAW_JOBS,
        [row | {"ingest_seq": n} for n, row in enumerate(ordered_postings)],
    )
    rules = data.vocabulary().skill
    for job in to_dicts(run_sql("clean_postings", data.path, raw_jobs=raw_table)):
        text = " ".join(
            job[name] or ""
            for name in ("job_title", "job_category", "job_description", "skills")
        )
        yield job, brute_force.match_skills(text, rules)


@pytest.mark.parametrize(
    ("writer", "output", "reused"),
    [
        ("write_parquet", "cleaned/jobs", []),
        ("write_parquet", "cleaned/job_skills", ["clean"]),
        ("write_csv", "exports/job_skills", ["clean", "tag"]),
    ],
)
def test_run_resumes_after_mid_stage_failure(
    data, workspace, uninterrupted, monkeypatch, writer, output, reused
):
    original_write = getattr(stages, writer)

    def fail_after_partial_write(df, path):
        if not path.endswith(output):
            return original_write(df, path)
        original_write(df.limit(3), path)
        raise InterruptedError

    def run(resume):
        return run_stages(
            workspace,
            data.vocabulary(),
            raw_jobs=data["raw_jobs"],
            skip_load=True,
            resume=resume,
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, writer, fail_after_partial_write)
        run(resume=False)
    with pytest.raises(MissingInputError):
        workspace.export("jobs")

    cleaned_files = set(Path(workspace.path("cleaned/jobs")).iterdir())
    assert run(resume=True).reused == reused
    assert all(path.exists() for path in cleaned_files) == ("clean" in reused)
    assert collect_exports(workspace) == uninterrupted


def test_resume_rejects_changed_rules_or_files_and_preserves_progress(
    spark, data, data_dir, workspace
):
    def resume_clean_stage(vocabulary, folder):
        return run_stages(
            workspace,
            vocabulary,
            raw_jobs=folder["raw_jobs"],
            only=["clean"],
            resume=True,
        ).reused

    assert resume_clean_stage(data.vocabulary(), data) == []
    with pytest.raises(ConfigurationError, match="other rules"):
        resume_clean_stage(VOCABULARY, data)
    with pytest.raises(ConfigurationError, match="other files"):
        resume_clean_stage(data.vocabulary(), DataFolder(spark, data_dir))
    assert resume_clean_stage(data.vocabulary(), data) == ["clean"]


def test_task_retries_do_not_change_exports_or_counts(data, workspace, uninterrupted):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up executor loss")

    raw_df = data["raw_jobs"]
    flaky_df = raw_df.repartition(3).mapInArrow(
        fail_at_end_of_first_attempt, raw_df.schema
    )
    clean_counts = stages.clean(workspace, flaky_df, data.vocabulary())
    stages.tag(workspace, workspace.cleaned_jobs(), data.vocabulary())
    jobs_df = workspace.tagged_jobs().mapInArrow(
        fail_at_end_of_first_attempt, schemas.CLEANED_JOBS
    )
    export_counts = stages.export(workspace, jobs_df, workspace.job_skills())
    assert collect_exports(workspace) == uninterrupted
    assert export_counts == {name: len(rows) for name, rows in uninterrupted.items()}
    assert clean_counts["sightings"] == raw_df.count()


def test_load_failure_is_reported_and_export_still_runs(
    spark, data, workspace, uninterrupted
):
    missing_db = Database(
        spark, Database.embedded(spark).url.removesuffix(";create=true")
    )
    report = run_stages(
        workspace, data.vocabulary(), raw_jobs=data["raw_jobs"], database=missing_db
    )
    assert "not found" in report.load_error
    assert (
        list(report.counts) == list(workspace.finished()) == ["clean", "tag", "export"]
    )
    assert collect_exports(workspace) == uninterrupted


def test_load_logs_when_no_database_is_configured(data, workspace, caplog):
    with caplog.at_level("INFO", "jobloom"):
        counts = stages.load(
            workspace, data["staged_jobs"], data["staged_job_skills"], data.vocabulary()
        )
    assert "No database loaded" in caplog.text
    assert counts["jobs"] == run_sql("incoming_jobs", data.path).num_rows


def test_rerunning_stage_invalidates_downstream_stages(workspace):
    for stage in ("clean", "tag", "load", "export"):
        workspace.finish(stage, {})
    workspace.begin("load")
    assert list(workspace.finished()) == ["clean", "tag", "export"]
    workspace.begin("tag")
    assert list(workspace.finished()) == ["clean"]


def test_truncated_state_file_is_treated_as_no_finished_stages(workspace, tmp_path):
    workspace.finish("clean", {"jobs": 1})
    state_file = tmp_path / "finished_stages.json"
    state_file.write_bytes(state_file.read_bytes()[:9])
    assert workspace.finished() == {}


def test_unmanaged_files_are_never_overwritten(data, workspace, tmp_path):
    unmanaged_file = tmp_path / "exports" / "jobs" / "precious.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(ConfigurationError, match="exports"):
        run_stages(workspace, data.vocabulary(), raw_jobs=data["raw_jobs"])
    assert unmanaged_file.exists()


def test_failing_source_is_reported_and_backfilled_without_affecting_other_sources(
    spark, data_dir, workspace
):
    data = DataFolder(spark, data_dir)
    inputs = {"pages": data["listing_pages"], "profiles": data["source_profiles"]}
    run_stages(
        workspace,
        data.vocabulary(),
        **inputs,
        settings=CollectionSettings(cap=None),
        only=["collect"],
    )
    baseline_rows = to_sorted_tuples(
        workspace.page_postings(), "source_rank", "page_id", "card_pos", "source_name"
    )
    failing_source = baseline_rows[0][-1]

    broken_selectors = when(
        col("source_name") == failing_source, lit(["ul > li"])
    ).otherwise(col("card_selectors"))
    inputs |= {
        "profiles": inputs["profiles"].withColumn("card_selectors", broken_selectors),
        "templates": data["backfill_templates"],
    }
    settings = CollectionSettings(cap=None, quota=40, as_of=date(2026, 3, 15))
    counts = run_stages(
        workspace, data.vocabulary(), **inputs, settings=settings
    ).counts

    expected = []
    for _, source in to_sorted_tuples(
        data["source_profiles"], "source_rank", "source_name"
    ):
        real_rows = [
            (source, False, page_id, card_pos)
            for _, page_id, card_pos, name in baseline_rows
            if name == source != failing_source
        ]
        expected += real_rows + [(source, True, None, None)] * (40 - len(real_rows))
    actual = to_sorted_tuples(
        workspace.page_postings(),
        "row_index",
        "source_name",
        "is_synthetic",
        "page_id",
        "card_pos",
    )
    assert actual == [(index, *row) for index, row in enumerate(expected, start=1)]

    (report,) = to_dicts(
        spark.read.parquet(workspace.path(SOURCE_REPORT)).filter(
            col("source_name") == failing_source
        )
    )
    assert (report["real_postings"], report["placeholders"]) == (0, 40)
    assert "ul > li" in report["reason"]
    synthetic_count = sum(row[1] for row in expected)
    assert (
        counts["collect"]["placeholders"]
        == workspace.export("jobs").filter("is_synthetic").count()
        == synthetic_count
    )


def test_resume_rejects_changed_profiles_templates_or_settings(data, workspace):
    inputs = {
        "pages": data["listing_pages"],
        "profiles": data["source_profiles"],
        "settings": CollectionSettings(as_of=date(2026, 3, 15)),
    }
    run_stages(workspace, data.vocabulary(), **inputs, only=["collect"])
    overrides = {
        "profiles": inputs["profiles"].withColumn("title_selectors", lit(["b"])),
        "templates": data["backfill_templates"],
        "settings": CollectionSettings(cap=7),
    }
    for name, value in overrides.items():
        with pytest.raises(ConfigurationError, match=f"other {name}"):
            run_stages(
                workspace, data.vocabulary(), **inputs | {name: value}, resume=True
            )
    assert run_stages(
        workspace, data.vocabulary(), **inputs, only=["collect"], resume=True
    ).reused == ["collect"]


def test_run_requires_exactly_one_input(data, workspace):
    with pytest.raises(ConfigurationError):
        run_stages(workspace, data.vocabulary(), pages=data["listing_pages"])
    with pytest.raises(ConfigurationError):
        run_stages(
            workspace,
            data.vocabulary(),
            raw_jobs=data["raw_jobs"],
            raw_files=data["raw_job_files"],
        )
    with pytest.raises(MissingInputError, match="collect"):
        run_stages(workspace, data.vocabulary())
