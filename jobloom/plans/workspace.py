"""Output directory layout and stage completion tracking for a pipeline run."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct
from pyspark.sql.types import StructType

from jobloom import schemas
from jobloom.errors import ConfigurationError, CorruptFileError, MissingInputError
from jobloom.functions.dates import format_iso_timestamp, to_utc_date
from jobloom.sources.snapshots import Snapshot
from jobloom.sources.tables import read_parquet
from jobloom.sources.typed_csv import read_csv
from jobloom.storage import Location, new_shared_dir

STAGES = ("collect", "clean", "tag", "load", "export")

PAGE_POSTINGS = "raw/page_postings"
FILE_RECORDS = "raw/file_records"
PAGE_REPORT = "reports/pages"
SOURCE_REPORT = "reports/boards"
FILE_PROBLEMS = "reports/file_problems"
CLEANED_JOBS = "cleaned/jobs"
TAGGED_JOBS = "cleaned/tagged_jobs"
JOB_SKILLS = "cleaned/job_skills"
EXPORTS = "exports"
EXTRACTS = "extracts"
MODEL = "model"

_FINISHED_STAGES_FILE = "finished_stages.json"
_INPUTS_FILE = "inputs.json"
_OVERWRITABLE_DIRS = {"raw", "reports", "cleaned", EXPORTS, EXTRACTS}

Counts = dict[str, int]


@dataclass(frozen=True)
class Workspace:
    """The output directory of a run. A stage's output can be read only after the stage is marked as finished."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None) -> "Workspace":
        """Return the workspace at `out_dir`, or a new one under the shared directory if none is given."""
        return cls(spark, out_dir or new_shared_dir(spark, "workspace"))

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def finished(self) -> dict[str, Counts]:
        """Return the row counts of each finished stage, keyed by stage name."""
        return self._read_record(_FINISHED_STAGES_FILE)

    def note_inputs(
        self, fingerprints: dict[str, str], must_be_unchanged: bool
    ) -> None:
        """Persist the run's input fingerprints so that a resumed run cannot reuse results from different inputs."""
        self._claim()
        previous = self._read_record(_INPUTS_FILE)
        changed = " and ".join(
            name
            for name, value in fingerprints.items()
            if previous.get(name, value) != value
        )
        if changed and must_be_unchanged:
            raise ConfigurationError(
                f"Cannot resume in {self.root}: the stopped run had other {changed}"
            )
        Location(self.spark, self.path(_INPUTS_FILE)).write_line(
            json.dumps(previous | fingerprints)
        )

    def begin(self, stage: str) -> None:
        """Invalidate a stage and its downstream dependents before any of its output is overwritten."""
        self._claim()
        invalidated = ["load"] if stage == "load" else STAGES[STAGES.index(stage) :]
        self._record(
            {
                name: counts
                for name, counts in self.finished().items()
                if name not in invalidated
            }
        )

    def finish(self, stage: str, counts: Counts) -> None:
        """Mark a stage as finished, once all of its output has been written."""
        self._record(self.finished() | {stage: counts})

    def extract_path(self, name: str) -> str:
        """Return the output path for a standalone table that is not part of any stage."""
        self._claim()
        return self.path(EXTRACTS, name)

    def page_postings(self) -> DataFrame:
        schema = (
            schemas.BACKFILLED_POSTINGS
            if self._counted("collect", "placeholders")
            else schemas.PAGE_POSTINGS
        )
        return read_csv(self.spark, self._output("collect", PAGE_POSTINGS), schema)

    def file_postings(self) -> DataFrame:
        """Read the valid records from the delivered files. `file_id` keeps its input data type."""
        records = self.spark.read.parquet(self._output("collect", FILE_RECORDS))
        return records.filter(isnull("problem")).drop("problem", "record")

    def raw_jobs(self) -> DataFrame:
        """Read the latest collect output, from pages or files, in the schema that the clean stage expects."""
        if not self._counted("collect", "pages"):
            return self.file_postings().withColumn(
                "ingest_seq", struct("file_id", "row_no")
            )
        # Order synthetic postings last so that deduplication always prefers a real posting.
        is_backfilled = self._counted("collect", "placeholders")
        order_cols = (
            ["is_synthetic", "row_index"]
            if is_backfilled
            else ["source_rank", "page_id", "card_pos"]
        )
        return self.page_postings().withColumns(
            {
                "ingest_seq": struct(*order_cols),
                "run_date": to_utc_date("scraped_at"),
                "scraped_at": format_iso_timestamp("scraped_at"),
            }
        )

    def cleaned_jobs(self) -> DataFrame:
        return read_parquet(
            self.spark, self._output("clean", CLEANED_JOBS), self._job_schema()
        )

    def tagged_jobs(self) -> DataFrame:
        return read_parquet(
            self.spark, self._output("tag", TAGGED_JOBS), self._job_schema()
        )

    def job_skills(self) -> DataFrame:
        return read_parquet(
            self.spark, self._output("tag", JOB_SKILLS), schemas.NAMED_PAIRS
        )

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot of the model, including its rejected rows."""
        return Snapshot(self.spark, self.path(MODEL))

    def export(self, table: str) -> DataFrame:
        """Read an exported table with its declared schema."""
        export_schemas = (
            schemas.FLAGGED_EXPORTS
            if self._counted("export", "placeholder_summary")
            else schemas.EXPORTS
        )
        return read_csv(
            self.spark, self._output("export", EXPORTS, table), export_schemas[table]
        )

    def _counted(self, stage: str, metric: str) -> bool:
        return metric in self.finished().get(stage, {})

    def _job_schema(self) -> StructType:
        return (
            schemas.FLAGGED_JOBS
            if self._counted("clean", "placeholders")
            else schemas.CLEANED_JOBS
        )

    def _claim(self) -> None:
        """Initialize the root as a workspace if needed, raising if its outputs would overwrite unrelated files."""
        entries = set(Location(self.spark, self.root).names())
        if _FINISHED_STAGES_FILE not in entries:
            if conflicts := sorted(entries & _OVERWRITABLE_DIRS):
                raise ConfigurationError(
                    f"{self.root} is not a workspace but already holds {', '.join(conflicts)}"
                )
            self._record({})

    def _output(self, stage: str, *parts: str) -> str:
        if stage not in self.finished():
            raise MissingInputError(
                f"The '{stage}' stage has not finished in {self.root}; run it first"
            )
        return self.path(*parts)

    def _read_record(self, filename: str) -> dict:
        """Read a JSON state file, treating it as empty if it is missing or was corrupted by a crash."""
        state_file = Location(self.spark, self.path(filename))
        try:
            return json.loads(state_file.first_line()) if state_file.exists() else {}
        except (json.JSONDecodeError, CorruptFileError):
            return {}

    def _record(self, finished: dict[str, Counts]) -> None:
        Location(self.spark, self.path(_FINISHED_STAGES_FILE)).write_line(
            json.dumps(finished)
        )
