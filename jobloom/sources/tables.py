"""Read and write Parquet tables. Reads always use an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from jobloom import schemas
from jobloom.model import Model, deduplicate_pairs, join_skill_names
from jobloom.storage import require_existing_path
from jobloom.vocabulary import Vocabulary

TABLE_SCHEMAS = {
    "raw_jobs": schemas.RAW_JOBS,
    "listing_pages": schemas.LISTING_PAGES,
    "raw_job_files": schemas.RAW_JOB_FILES,
    "stored_jobs": schemas.STORED_JOBS,
    "stored_skills": schemas.STORED_SKILLS,
    "stored_job_skills": schemas.STORED_PAIRS,
    "staged_jobs": schemas.STAGED_JOBS,
    "staged_job_skills": schemas.NAMED_PAIRS,
    "legacy_jobs": schemas.LEGACY_JOBS,
    "source_profiles": schemas.SOURCE_PROFILES,
    "match_rules": schemas.MATCH_RULES,
    "backfill_templates": schemas.BACKFILL_TEMPLATES,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, resolving columns by name. Missing columns are null and extra columns are ignored."""
    return spark.read.schema(schema).parquet(require_existing_path(spark, path))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or a `.json` file holding an array of rows, which suits manually maintained tables."""
    if not path.endswith(".json"):
        return read_parquet(spark, path, schema)
    return spark.read.json(
        require_existing_path(spark, path), schema, multiLine=True, mode="FAILFAST"
    )


def write_parquet(rows: DataFrame, path: str, compression: str | None = None) -> int:
    """Overwrite the table at `path` and return the number of rows written."""
    observed_df, observation = observe_row_count(rows)
    observed_df.write.mode("overwrite").parquet(path, compression=compression)
    return observation.get["rows"]


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts `rows` during the write, avoiding a second scan."""
    observation = Observation()
    return rows.observe(observation, count(lit(1)).alias("rows")), observation


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


@dataclass(frozen=True)
class DataFolder:
    """A directory of input tables, each stored as a file or directory named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.path}/{table}.parquet", TABLE_SCHEMAS[table]
        )

    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_table(self["match_rules"])

    def model(self) -> Model:
        return Model(
            self["stored_jobs"], self["stored_skills"], self["stored_job_skills"]
        )

    def named_pairs(self) -> DataFrame:
        return join_skill_names(
            deduplicate_pairs(self["stored_job_skills"]), self["stored_skills"]
        )
