"""Physical plan properties that determine how the jobs scale to large inputs."""

import re

import pytest
from jobloom.operators.cleaning import clean_postings, with_duplicate_key, with_job_id
from jobloom.sources.tables import DataFolder

# Python UDFs only parse HTML, merge graph chunks, and deduplicate streaming batches. Everything else runs in the JVM.
PYTHON_UDF_QUERIES = {
    *(
        "extract_cards",
        "extract_card_fields",
        "extract_card_links",
        "selector_usage",
        "page_outcomes",
    ),
    *("duplicate_clusters", "company_name_groups"),
    "stream_clean_postings",
}
# These reports output a dense matrix, including empty cells.
FULL_MATRIX_QUERIES = {"category_location_matrix", "measures_under_skill_filter"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(with_settings, many_partitions):
    with with_settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    ):
        yield


def test_cleaning_plan_has_one_scan_two_shuffles_and_no_duplicate_string_expressions(
    spark, small_dir
):
    data = DataFolder(spark, small_dir)
    plan = get_physical_plan(clean_postings(data["raw_jobs"], data.vocabulary()))
    assert [
        plan.count(token) for token in ("FileScan", "Exchange", "initcap(", "sha1(")
    ] == [1, 2, 1, 1]
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
