"""Helpers for the shared checkpoint directory and for small files on any Hadoop file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from jobloom.errors import ConfigurationError, CorruptFileError, MissingInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Used for Parquet files that accumulate until they expire: intermediate tables and snapshot versions.
HIGH_COMPRESSION_CODEC = "zstd"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="jobloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage. The result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which is smaller than a checkpoint for long text and allows column pruning."""
    path = new_shared_dir(df.sparkSession, "rows")
    df.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `MissingInputError` if it does not exist."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"Input not found: {path}")
    return path


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> Iterator[str]:
        """Lazily yield the directory's entry names in arbitrary order, or nothing if it does not exist."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def first_line(self) -> str:
        """Return the first line of a UTF-8 file, or an empty string if the file is empty."""
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(
            self._fs.open(self._path), "UTF-8"
        )
        with closing(
            getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            try:
                return reader.readLine() or ""
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    != "ChecksumException"
                ):
                    raise
                raise CorruptFileError(
                    f"{self._path} was cut off or changed after it was written"
                ) from error

    def write_line(self, line: str) -> None:
        """Overwrite the file with a single line."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(f"{line}\n".encode())

    def rename_to_new(self, target: "Location") -> bool:
        """Rename the file to `target`. Return False if the target already exists or the rename fails."""
        return not target.exists() and self._fs.rename(self._path, target._path)
