"""Versioned Parquet tables with atomic multi-table commits.

Data folders are immutable. A versioned manifest lists the folders of each table and is published only after all
of them are written, so readers see either all of a job's changes or none. Each root supports only one writer at
a time.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.errors import LoadError, MissingInputError
from jobloom.model import Model
from jobloom.sources.tables import write_parquet
from jobloom.storage import HIGH_COMPRESSION_CODEC, Location


class Snapshot:
    """The latest version of the tables under `root`. Other readers do not see changes until `publish` is called."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        manifest_files = [
            name
            for name in Location(spark, f"{root}/versions").names()
            if name.endswith(".json")
        ]
        self.version = (
            int(max(manifest_files).removesuffix(".json")) if manifest_files else 0
        )
        manifest = (
            json.loads(self._manifest(self.version).first_line())
            if manifest_files
            else {}
        )
        self.tag: str | None = manifest.get("tag")
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingInputError(
                f"No table '{name}' has been published in {self.root}"
            )
        return self._read(
            StructType.fromJson(self._tables[name]["schema"]), self.folders(name)
        )

    def get(self, name: str, default: DataFrame | None) -> DataFrame | None:
        return self[name] if name in self else default

    def model(self) -> Model:
        return Model(self["jobs"], self["skills"], self["job_skills"])

    def folders(self, name: str) -> dict[str, int]:
        """Return the row count of each of a table's data folders, or an empty dict if the table does not exist."""
        return self._tables[name]["folders"] if name in self else {}

    def row_count(self, name: str) -> int:
        return sum(self.folders(name).values())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        return self._write(name, df, {})

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the appended rows, read back from storage."""
        return self._write(name, df, self.folders(name))

    def clear(self, name: str) -> None:
        """Truncate the table."""
        self._tables[name]["folders"] = {}

    def merge_small_folders(self, most: int = 64) -> None:
        """Compact tables with more than `most` folders so that frequent appends do not slow down reads.

        Only the smaller half of the folders is rewritten, which limits write amplification.
        """
        for name in self._tables:
            by_size = sorted(self.folders(name).items(), key=lambda item: item[1])
            if len(by_size) > most:
                split_at = len(by_size) // 2 + 1
                self._write(
                    name,
                    self._read(self[name].schema, dict(by_size[:split_at])),
                    dict(by_size[split_at:]),
                )

    def publish(self, tag: str | None = None) -> None:
        """Commit all changes atomically. `tag` lets a restarted job detect work it has already committed."""
        temp_manifest = Location(
            self.spark, f"{self.root}/versions/_draft-{uuid.uuid4().hex}"
        )
        temp_manifest.write_line(json.dumps({"tag": tag, "tables": self._tables}))
        if not temp_manifest.rename_to_new(self._manifest(self.version + 1)):
            raise LoadError(
                f"Another job published version {self.version + 1} of {self.root} first"
            )
        self.version, self.tag = self.version + 1, tag

    def superseded_folders(self) -> list[str]:
        """List data folders this version does not reference. A retention job can delete them once readers finish."""
        referenced = {folder for name in self._tables for folder in self.folders(name)}
        data_dir = f"{self.root}/data"
        return [
            f"{data_dir}/{folder}"
            for folder in Location(self.spark, data_dir).names()
            if folder not in referenced
        ]

    def _write(
        self, name: str, df: DataFrame, retained_folders: dict[str, int]
    ) -> DataFrame:
        folder = f"{name}-{uuid.uuid4().hex}"
        new_folders = {
            folder: write_parquet(
                df, f"{self.root}/data/{folder}", HIGH_COMPRESSION_CODEC
            )
        }
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": retained_folders | new_folders,
        }
        return self._read(df.schema, new_folders)

    def _read(self, schema: StructType, folders: dict[str, int]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/data/{folder}" for folder in folders)
        )

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version:010d}.json")
