"""Read and write UTF-8 CSV with a header row that round-trips losslessly and works in spreadsheet and BI tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.errors import MissingInputError, SchemaMismatchError
from jobloom.sources.tables import observe_row_count
from jobloom.storage import Location

TIMESTAMP_FORMAT_SECONDS = "yyyy-MM-dd'T'HH:mm:ssXXX"
TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable across tasks, so cap their size.
ROWS_PER_FILE = 250_000

# Escape quotes by doubling them (RFC 4180). An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "timeZone": "UTC"}


def write_csv(
    rows: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT_SECONDS
) -> int:
    """Overwrite the CSV table at `path` and return the number of rows written. Nulls become empty fields."""
    observed_df, observation = observe_row_count(rows)
    observed_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        timestampFormat=timestamp_format,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv` using an explicit schema. Only empty fields become null.

    One file's header is validated eagerly. The others are validated as they are scanned.
    """
    header = read_header(spark, path)
    if header != schema.names:
        raise SchemaMismatchError(
            f"{path} has the columns {header}, but {schema.names} are declared"
        )
    # By default, the parser treats a NUL character next to a quote as an escape character and drops it.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from an arbitrary part file of a CSV table."""
    part_file = next(
        (name for name in Location(spark, path).names() if name.endswith(".csv")), None
    )
    if not part_file:
        raise MissingInputError(f"No CSV files in {path}")
    return Location(spark, f"{path}/{part_file}").first_line().split(",")
