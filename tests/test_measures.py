"""Tests for filter propagation to dashboard measures, using a synthetic data model."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from jobloom import schemas
from jobloom.functions.means import exact_mean
from jobloom.model import Model
from jobloom.operators.measures import evaluate_measures
from jobloom.operators.summaries import publish_views
from tests.support import create_df, to_sorted_tuples

MEASURE_COLUMNS = (
    "total_jobs",
    "average_salary_usd",
    "total_job_skill_links",
    "top_skill_job_count",
)


@pytest.fixture(scope="module")
def model(spark):
    jobs = [
        {
            "job_id": "a",
            "location": "Kep",
            "experience_level": "Entry level",
            "salary_avg": Decimal(100),
        },
        {
            "job_id": "b",
            "location": "Kep",
            "experience_level": "Mid level",
            "salary_avg": Decimal(400),
        },
        {"job_id": "c", "location": "Takeo", "experience_level": "Senior level"},
    ]
    return Model(
        create_df(spark, schemas.STORED_JOBS, jobs),
        spark.createDataFrame([(1, "Git"), (2, "SQL")], schemas.STORED_SKILLS),
        spark.createDataFrame(
            [("a", 1), ("a", 2), ("c", 2), ("gone", 2)], schemas.STORED_PAIRS
        ),
    )


def test_skill_filter_applies_to_links_but_not_jobs(model):
    assert to_sorted_tuples(evaluate_measures(model), *MEASURE_COLUMNS) == [
        (3, 250, 4, 3)
    ]
    assert to_sorted_tuples(
        evaluate_measures(model, skill_filter=col("skill_name") == "Git"),
        *MEASURE_COLUMNS,
    ) == [(3, 250, 1, 1)]


def test_job_filter_applies_to_jobs_and_links(model):
    assert to_sorted_tuples(
        evaluate_measures(model, job_filter=col("location") == "Kep"), *MEASURE_COLUMNS
    ) == [(2, 250, 2, 1)]
    no_match_df = evaluate_measures(model, job_filter=col("location") == "Nowhere")
    assert to_sorted_tuples(
        no_match_df, *MEASURE_COLUMNS, "salary_coverage", "jobs_per_company"
    ) == [(0, None, 0, 0, None, None)]


def test_seniority_measures_override_experience_level_grouping(model):
    measures_df = evaluate_measures(model, by=["location", "experience_level"])
    assert to_sorted_tuples(
        measures_df,
        "experience_level",
        "total_jobs",
        "entry_level_jobs",
        "senior_level_jobs",
    ) == [
        ("Entry level", 1, 1, 0),
        ("Mid level", 1, 1, 0),
        ("Senior level", 1, 0, 1),
    ]


def test_level_filter_applies_to_all_but_seniority_measures(model):
    columns = (
        "total_jobs",
        "average_salary_usd",
        "entry_level_jobs",
        "senior_level_jobs",
    )
    assert to_sorted_tuples(
        evaluate_measures(model, levels=["Mid level"]), *columns
    ) == [(1, 400, 1, 1)]
    assert to_sorted_tuples(
        evaluate_measures(model, by=["location"], levels=["Mid level"]), *columns
    ) == [(1, 400, 1, 0)]


def test_republishing_replaces_all_nine_views(spark, model):
    publish_views(model, "trial_")
    view_names = publish_views(
        Model(model.jobs.filter("job_id = 'c'"), model.skills, model.pairs), "trial_"
    )
    assert sorted(view_names) == sorted(f"trial_{name}" for name in schemas.EXPORTS)
    assert to_sorted_tuples(
        spark.sql("SELECT location, job_count FROM trial_location_summary")
    ) == [("Takeo", 1)]


def test_exact_mean_is_independent_of_partitioning_and_includes_extreme_values(spark):
    salaries_df = spark.range(5000).select((col("id") * 1234.565).alias("salary_avg"))
    assert (
        len(
            {
                salaries_df.repartition(n).agg(exact_mean(salaries_df)).first()[0]
                for n in (1, 3, 7)
            }
        )
        == 1
    )
    outlier_df = spark.createDataFrame(
        [(1e300,), (100.0,), (None,)], "salary_avg double"
    )
    assert outlier_df.agg(exact_mean(outlier_df)).first()[0] == 5e299
