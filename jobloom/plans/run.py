"""Entry point for the end-to-end pipeline: collect, clean, tag, load and export."""

import hashlib
import logging
from collections.abc import Collection
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, struct, to_json, xxhash64

from jobloom.distribute import estimate_size_bytes
from jobloom.errors import ConfigurationError, JobloomError
from jobloom.operators.backfill import source_shortfall, backfill_raw_jobs
from jobloom.operators.collection import CollectionSettings
from jobloom.plans import stages
from jobloom.plans.workspace import STAGES, Counts, Workspace
from jobloom.sources.database import Database
from jobloom.vocabulary import Vocabulary

logger = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Row counts per finished stage, the stages reused from an interrupted run, and the load error, if any."""

    counts: dict[str, Counts] = field(default_factory=dict)
    reused: list[str] = field(default_factory=list)
    load_error: str | None = None


def run_stages(
    workspace: Workspace,
    vocabulary: Vocabulary,
    *,
    pages: DataFrame | None = None,
    profiles: DataFrame | None = None,
    raw_files: DataFrame | None = None,
    raw_jobs: DataFrame | None = None,
    templates: DataFrame | None = None,
    settings: CollectionSettings = CollectionSettings(),
    database: Database | None = None,
    skip_collect: bool = False,
    skip_load: bool = False,
    resume: bool = False,
    only: Collection[str] = STAGES,
) -> RunReport:
    """Build the model and the nine exports from listing `pages`, delivered `raw_files` or a `raw_jobs` table.

    If no input is given, or `skip_collect` is set, the run starts from the workspace's latest collect output. `only`
    restricts the run to the given stages. `settings` holds the per-page cap and the target or quota up to which each
    source is backfilled with synthetic jobs when `templates` is given.

    With `resume`, the finished stages of an interrupted run are reused; its input files, rules, profiles, templates
    and settings must match. The exports do not depend on the load stage, so a load failure is reported and the run
    continues.
    """
    inputs = [source for source in (pages, raw_files, raw_jobs) if source is not None]
    if len(inputs) > 1 or (pages is not None and profiles is None):
        raise ConfigurationError(
            "Give one input: pages with their profiles, raw files, or a raw table"
        )
    if templates is not None and (profiles is None or settings.as_of is None):
        raise ConfigurationError(
            "Placeholders need the profiles and a day to date them back from"
        )

    # A run without an input continues from the workspace's state, so only the parameters it specifies must match.
    run_params = {
        "profiles": _fingerprint_table(profiles),
        "templates": _fingerprint_table(templates),
        "settings": settings,
    }
    run_params = {
        name: value
        for name, value in run_params.items()
        if inputs or value not in (None, CollectionSettings())
    }
    run_params |= {"rules": vocabulary} | {
        "files": _fingerprint_files(source) for source in inputs
    }
    fingerprints = {
        name: hashlib.sha256(repr(value).encode()).hexdigest()
        for name, value in run_params.items()
    }
    workspace.note_inputs(fingerprints, must_be_unchanged=resume)

    def run_collect() -> Counts:
        if pages is None:
            return stages.collect_files(workspace, raw_files)
        return stages.collect_pages(
            workspace, pages, profiles, vocabulary, settings, templates
        )

    def run_clean() -> Counts:
        raw = workspace.raw_jobs() if raw_jobs is None else raw_jobs
        if templates is not None and "is_synthetic" not in raw.columns:
            shortfalls = source_shortfall(
                raw, profiles, quota=settings.quota_for(profiles)
            )
            raw = backfill_raw_jobs(raw, shortfalls, templates, settings.as_of)
        return stages.clean(workspace, raw, vocabulary)

    stage_runners = {
        "collect": run_collect,
        "clean": run_clean,
        "tag": lambda: stages.tag(
            workspace, workspace.cleaned_jobs(), vocabulary, unique_ids=True
        ),
        "load": lambda: stages.load(
            workspace,
            workspace.tagged_jobs(),
            workspace.job_skills(),
            vocabulary,
            database=database,
        ),
        "export": lambda: stages.export(
            workspace, workspace.tagged_jobs(), workspace.job_skills()
        ),
    }
    skip_flags = {
        "collect": skip_collect or (pages is None and raw_files is None),
        "load": skip_load,
    }

    report = RunReport()
    for name in STAGES:
        if name not in only or skip_flags.get(name):
            logger.info("Stage '%s' skipped", name)
        elif resume and name in (finished := workspace.finished()):
            logger.info("Stage '%s' had finished: %s", name, finished[name])
            report.counts[name] = finished[name]
            report.reused.append(name)
        else:
            try:
                report.counts[name] = stage_runners[name]()
            except (JobloomError, PySparkException, Py4JJavaError) as error:
                if name != "load":
                    raise
                logger.error("The load failed; the export still runs: %s", error)
                report.load_error = str(error)
    return report


def _fingerprint_files(df: DataFrame) -> tuple[int, int]:
    """Return a hash of the input file paths, computed in the JVM, and the estimated total size in bytes."""
    array_seq = getattr(df.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return array_seq.unsafeWrapArray(
        df._jdf.inputFiles()
    ).toSet().hashCode(), estimate_size_bytes(df)


def _fingerprint_table(df: DataFrame | None) -> tuple[int, int] | None:
    """Return the row count and an order-independent hash of the rows."""
    if df is None:
        return None
    return tuple(df.agg(count("*"), bit_xor(xxhash64(to_json(struct("*"))))).first())
