"""Tests for raw CSV ingestion. The files built here are synthetic, and many are deliberately malformed."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import regexp_extract, spark_partition_id

from jobloom import schemas
from jobloom.errors import MissingInputError
from jobloom.plans import stages
from jobloom.plans.workspace import FILE_PROBLEMS, Workspace
from jobloom.queries import collection
from jobloom.sources.raw_files import (
    MISSING_TOKENS,
    audit_files,
    parse_file_records,
    read_raw_file_lines,
)
from tests import brute_force
from tests.support import assert_same_rows, create_df, read_input_rows, to_sorted_tuples

RUN_DATE = date(2026, 3, 15)


def build_file_rows(texts):
    return [
        {"file_id": n, "run_date": RUN_DATE, "csv_text": text}
        for n, text in enumerate(texts, start=1)
    ]


def expected_postings(files):
    for file in files:
        (header, _), *records = brute_force.parse_csv_records(
            file["csv_text"] or ""
        ) or [([], False)]
        for row_no, (fields, has_unclosed_quote) in enumerate(records, start=1):
            if not has_unclosed_quote and len(fields) <= len(header):
                fields_by_name = dict(reversed(list(zip(header, fields, strict=False))))
                non_null_fields = {
                    name: value
                    for name, value in fields_by_name.items()
                    if value not in MISSING_TOKENS
                }
                values = {
                    name: non_null_fields.get(name) for name in schemas.RAW_COLUMNS
                }
                yield {"file_id": file["file_id"], "row_no": row_no} | values


def expected_audit(files):
    for file in files:
        text = file["csv_text"]
        (header, _), *records = brute_force.parse_csv_records(text or "") or [
            ([], False)
        ]
        malformed_count = sum(
            has_unclosed_quote or len(fields) > len(header)
            for fields, has_unclosed_quote in records
        )
        first_file_id = min(
            other["file_id"] for other in files if other["csv_text"] == text
        )
        yield {
            "file_id": file["file_id"],
            "status": (
                "lost"
                if text is None
                else "empty" if not records else "damaged" if malformed_count else "ok"
            ),
            "record_count": len(records),
            "malformed_count": malformed_count,
            "short_count": sum(
                not has_unclosed_quote and len(fields) < len(header)
                for fields, has_unclosed_quote in records
            ),
            "missing_columns": sorted(set(schemas.RAW_COLUMNS) - set(header)),
            "extra_columns": sorted(set(header) - set(schemas.RAW_COLUMNS)),
            "repeat_of": (
                first_file_id if text and first_file_id < file["file_id"] else None
            ),
        }


def filter_valid_records(records_df):
    return records_df.filter("problem IS NULL").drop("run_date", "problem", "record")


def test_scan_and_audit_of_stored_files_match_reference(spark, data_dir):
    files = read_input_rows(data_dir, "raw_job_files")
    assert_same_rows(
        collection.scan_raw_csv(spark, data_dir), list(expected_postings(files))
    )
    assert_same_rows(
        collection.raw_file_audit(spark, data_dir), list(expected_audit(files))
    )


def generate_csv_texts(count, max_tokens):
    rng = random.Random(7)
    headers = [
        "job_id,salary,x\n",
        '\N{BYTE ORDER MARK}"salary",job_id,salary\r\n',
        "\n\r\njob_id\n",
        "",
    ]
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é🙂",
        " ",
        "\\",
        "NA",
        "\N{BYTE ORDER MARK}",
    ]
    return [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_parsing_files_on_disk_is_independent_of_input_splits(
    spark, tmp_path, with_settings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("jobloom.distribute.BROADCAST_BYTES", broadcast_bytes)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    texts = [
        f"{text}\n"
        for text in (*generate_csv_texts(60, 25), *generate_csv_texts(20, 2000))
    ]
    for file_id, text in enumerate(texts, start=1):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    with with_settings(small_split_conf):
        lines_df = read_raw_file_lines(spark, str(tmp_path), RUN_DATE)
        assert lines_df.select("file_id", "block").distinct().count() > len(texts) + 30
        from_disk_df = parse_file_records(lines_df).withColumn(
            "file_id", regexp_extract("file_id", r"(\d+)\.csv", 1).cast("long")
        )
        assert_same_rows(
            filter_valid_records(from_disk_df),
            list(expected_postings(build_file_rows(texts))),
        )
        from_table_df = parse_file_records(
            create_df(spark, schemas.RAW_JOB_FILES, build_file_rows(texts))
        )
        assert to_sorted_tuples(
            from_disk_df, "file_id", "row_no", "problem"
        ) == to_sorted_tuples(from_table_df, "file_id", "row_no", "problem")


def test_random_csv_text_matches_reference_parser(spark):
    files = build_file_rows([None, None, "", "", *generate_csv_texts(1500, 25)])
    files_df = create_df(spark, schemas.RAW_JOB_FILES, files)
    assert_same_rows(
        filter_valid_records(parse_file_records(files_df)),
        list(expected_postings(files)),
    )
    assert_same_rows(audit_files(files_df), list(expected_audit(files)))


def test_large_file_in_table_is_parsed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("jobloom.sources.raw_files.LARGE_FILE_BYTES", 1000)
    files = build_file_rows(
        [
            "job_id,salary\n" + "".join(f'{n},"a\nb"\n' for n in range(800)),
            None,
            *generate_csv_texts(40, 1500),
        ]
    )
    records_df = parse_file_records(create_df(spark, schemas.RAW_JOB_FILES, files))
    assert_same_rows(filter_valid_records(records_df), list(expected_postings(files)))
    assert to_sorted_tuples(records_df.filter("file_id = 2"), "problem") == [
        ("lost_file",)
    ]
    by_partition = (
        records_df.select("file_id", spark_partition_id().alias("task"))
        .filter("file_id = 1")
        .groupBy("task")
    )
    assert max(count for _, count in to_sorted_tuples(by_partition.count())) < 200


def test_very_long_field_does_not_overflow_stack(spark):
    files = build_file_rows(['job_description\n"' + 'say ""hi"",\r\n' * 200_000 + '"'])
    records_df = parse_file_records(create_df(spark, schemas.RAW_JOB_FILES, files))
    assert to_sorted_tuples(records_df, "job_description") == [
        ('say "hi",\r\n' * 200_000,)
    ]


def test_collect_files_quarantines_bad_records_with_file_id_and_row_number(
    spark, tmp_path
):
    files = build_file_rows([None, "job_id\n", 'job_id\na\nb,c\n"d\ne'])
    workspace = Workspace(spark, str(tmp_path))
    assert stages.collect_files(
        workspace, create_df(spark, schemas.RAW_JOB_FILES, files)
    ) == {"postings": 1, "problems": 4}
    assert to_sorted_tuples(spark.read.parquet(workspace.path(FILE_PROBLEMS))) == [
        (1, None, "lost_file", None),
        (2, None, "empty_file", None),
        (3, 2, "too_many_fields", "b,c"),
        (3, 3, "unclosed_quote", '"d\ne'),
    ]


def test_columns_are_mapped_by_header_for_each_file_on_disk(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        "job_id,job_title\r\na,ចុងភៅ\r\n".encode("utf-8-sig")
    )
    (tmp_path / "2.csv").write_bytes(b"extra,job_title,job_id\nx,Caf\xe9,b\n")
    (tmp_path / "notes.txt").write_text("job_id\nc\n")
    records_df = parse_file_records(read_raw_file_lines(spark, str(tmp_path), RUN_DATE))
    assert to_sorted_tuples(records_df, "job_id", "job_title") == [
        ("a", "ចុងភៅ"),
        ("b", "Caf\N{REPLACEMENT CHARACTER}"),
    ]
    with pytest.raises(MissingInputError):
        read_raw_file_lines(spark, str(tmp_path / "absent"))
