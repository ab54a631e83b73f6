"""Parse and audit raw CSV files of job sightings, where each file has its own header.

Spark's CSV source applies one schema to all files by position, and cannot number records or distinguish too few
fields from too many. This module splits records and fields with Spark's built-in regex functions instead.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from jobloom.distribute import (
    ROW_GROUP_BYTES,
    broadcast_if_measured_small,
    spread,
    get_num_partitions,
    with_group_aggregates,
)
from jobloom.functions.dates import to_utc_date
from jobloom.functions.text import nested_literal
from jobloom.schemas import RAW_COLUMNS
from jobloom.sources.csv_lines import parse_numbered_records
from jobloom.storage import require_existing_path, materialize

# Null markers commonly written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Records from a `csv_text` value above this size are repartitioned across all tasks before being split into fields.
LARGE_FILE_BYTES = 16 * 2**20

# All quantifiers are possessive, so matching runs in linear time and long fields cannot overflow the stack.
_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED}"?+)?+{_UNQUOTED}'
_NEXT_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def read_raw_file_lines(
    spark: SparkSession, path: str, run_date: date | None = None
) -> DataFrame:
    """Read the lines of a CSV file or directory as input for `parse_file_records`. Files are ordered by path.

    Files of any size are read with one task per block. `run_date` defaults to each file's modification date
    in UTC.
    """
    return spark.read.text(
        require_existing_path(spark, path), lineSep="\n", pathGlobFilter="*.csv"
    ).select(
        col("_metadata.file_path").alias("file_id"),
        (
            lit(run_date)
            if run_date
            else to_utc_date("_metadata.file_modification_time")
        ).alias("run_date"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_order"),
        make_valid_utf8("value").alias("line"),
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, numbered by `row_no`, with the 14 raw columns mapped by header name.

    `files` either holds each file's content in a `csv_text` column or is the output of `read_raw_file_lines`.

    `problem` is null for valid records. Malformed records get `unclosed_quote` or `too_many_fields` and keep their
    raw text in `record`. A file with no records yields one placeholder row marked `lost_file` or `empty_file`.
    """
    problem = (
        when(col("lost"), "lost_file")
        .when(isnull("record"), "empty_file")
        .when(_has_unclosed_quote(col("fields")), "unclosed_quote")
        .when(size("fields") > col("width"), "too_many_fields")
    )

    def get_column(index: int) -> Column:
        field = _unquote_field(get("fields", get("positions", index)))
        return field.alias(RAW_COLUMNS[index])

    return (
        (
            _parse_records_from_texts
            if "csv_text" in files.columns
            else _parse_records_from_lines
        )(files)
        .withColumn("fields", _fields(col("record")))
        .select(
            "file_id",
            "row_no",
            "run_date",
            *map(get_column, range(len(RAW_COLUMNS))),
            problem.alias("problem"),
            "record",
        )
        .select(
            "file_id",
            "row_no",
            "run_date",
            *(
                when(~col(name).isin(*MISSING_TOKENS), col(name)).alias(name)
                for name in RAW_COLUMNS
            ),
            "problem",
            when(isnotnull("problem"), col("record")).alias("record"),
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, record counts, schema drift, and the earlier file it duplicates, if any."""
    expected = nested_literal(RAW_COLUMNS, "array<string>")
    header = col("header")
    record_count = size("surplus")
    # Each record's field count minus the header's. An unclosed quote counts as one extra field.
    field_count_diffs = transform(
        transform("records", _fields),
        lambda fields: when(_has_unclosed_quote(fields), 1).otherwise(
            size(fields) - size(header)
        ),
    )
    malformed_count = size(F.filter("surplus", lambda diff: diff > 0))
    status = (
        when(col("lost"), "lost")
        .when(record_count == 0, "empty")
        .when(malformed_count > 0, "damaged")
        .otherwise("ok")
    )
    content_key = when(col("csv_text") != "", sha2("csv_text", 256)).otherwise(
        col("file_id").cast("string")
    )
    audit_df = (
        _with_header_and_records(files)
        .withColumn("surplus", field_count_diffs)
        .select(
            "file_id",
            status.alias("status"),
            record_count.cast("long").alias("record_count"),
            malformed_count.cast("long").alias("malformed_count"),
            size(F.filter("surplus", lambda diff: diff < 0))
            .cast("long")
            .alias("short_count"),
            sort_array(array_except(expected, header)).alias("missing_columns"),
            sort_array(array_except(header, expected)).alias("extra_columns"),
            content_key.alias("content"),
        )
    )
    with_first_file_df = with_group_aggregates(
        audit_df, "content", "file_id", repeat_of=F.min("file_id")
    )
    return with_first_file_df.withColumn(
        "repeat_of", nullif("repeat_of", "file_id")
    ).drop("content")


def _parse_records_from_texts(files: DataFrame) -> DataFrame:
    def explode_records(df: DataFrame) -> DataFrame:
        return (
            _with_header_and_records(df)
            .select(
                "file_id",
                "run_date",
                "lost",
                *_header_layout_columns(col("header")),
                "records",
            )
            .select("*", posexplode_outer("records").alias("position", "record"))
            .withColumn("row_no", col("position") + 1)
            .drop("records")
        )

    is_large = coalesce(octet_length("csv_text"), lit(0)) > LARGE_FILE_BYTES
    if files.filter(is_large).isEmpty():
        return explode_records(files)
    repartitioned_df = explode_records(files.filter(is_large)).repartition(
        get_num_partitions(files.sparkSession), "file_id", "row_no"
    )
    return explode_records(files.filter(~is_large)).union(repartitioned_df)


def _parse_records_from_lines(lines: DataFrame) -> DataFrame:
    files_df, records_df = parse_numbered_records(lines)
    headers_df = files_df.withColumn(
        "header", transform(_fields(col("header")), _unquote_field)
    )
    layouts_df = materialize(
        headers_df.select(
            "file_id",
            "run_date",
            "data_records",
            *_header_layout_columns(col("header")),
        )
    )
    with_empty_files_df = records_df.unionByName(
        layouts_df.filter("data_records < 1").select("file_id"),
        allowMissingColumns=True,
    )
    return with_empty_files_df.join(
        broadcast_if_measured_small(layouts_df), "file_id"
    ).withColumn("lost", lit(False))


def _header_layout_columns(header: Column) -> list[Column]:
    """Return columns for the header's field count and the index of each raw column within it."""
    positions = transform(
        nested_literal(RAW_COLUMNS, "array<string>"),
        lambda name: array_position(header, name) - 1,
    )
    return [
        size(header).alias("width"),
        positions.cast("array<int>").alias("positions"),
    ]


def _with_header_and_records(files: DataFrame) -> DataFrame:
    """Add `lost` (the content is null), `header` (column names) and `records` (raw text of each data record)."""
    raw_records = coalesce(
        regexp_extract_all("csv_text", lit(_NEXT_RECORD), 1), array()
    )
    split_df = spread(files, ROW_GROUP_BYTES).withColumn("records", raw_records)
    return split_df.withColumns(
        {
            "lost": isnull("csv_text"),
            "header": coalesce(
                transform(_fields(get("records", 0)), _unquote_field), array()
            ),
            "records": F.slice("records", 2, size("records")),
        }
    )


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _has_unclosed_quote(fields: Column) -> Column:
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED}\z')


def _unquote_field(field: Column) -> Column:
    # Fast path: most quoted fields have no embedded quotes and can skip the regex.
    trimmed = btrim(field, lit('"'))
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED})"?(.*)', group) for group in (1, 2)
    )
    return (
        when(~field.startswith('"'), field)
        .when(
            (octet_length(trimmed) == octet_length(field) - 2)
            & field.endswith('"')
            & ~trimmed.contains('"'),
            trimmed,
        )
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), suffix))
    )
