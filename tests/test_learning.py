"""Tests for the machine learning jobs, evaluated on held-out job postings and skill terms."""

import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal
from itertools import permutations, product

import pytest
from pyspark.sql.functions import expr

from jobloom import schemas
from jobloom.learning.category import predict_categories
from jobloom.learning.role_families import UNGROUPED, assign_role_families
from jobloom.learning.salary import predict_salaries
from jobloom.learning.skill_tags import predict_skill_tags
from jobloom.learning.skill_terms import discover_skill_terms
from jobloom.operators.cleaning import with_missing_columns
from jobloom.queries import learning
from jobloom.sources.tables import DataFolder
from tests import brute_force
from tests.support import create_df, to_dicts, read_input_rows, to_sorted_tuples

HOLDOUT_FILTER = "job_id RLIKE '[012]$'"


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return DataFolder(spark, data_dir)


def split(rows, split_name):
    return [row for row in rows if row["data_split"] == split_name]


def test_category_model_beats_majority_baseline_without_holdout_leakage(data):
    result = predict_categories(data["stored_jobs"])
    rows = to_dicts(result.predictions)
    label_counts = Counter(row["job_category"] for row in split(rows, "train"))
    holdout = split(rows, "holdout")
    accuracy = statistics.mean(
        row["predicted_category"] == row["job_category"] for row in holdout
    )
    baseline = statistics.mean(
        label_counts.most_common(1)[0][0] == row["job_category"] for row in holdout
    )
    assert accuracy >= baseline + 0.4
    assert result.scores == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )
    assert {row["predicted_category"] for row in rows} <= set(label_counts) - {
        None,
        "Other",
    }

    corrupted_df = data["stored_jobs"].withColumn(
        "job_category", expr(f"if({HOLDOUT_FILTER}, 'Wrong', job_category)")
    )
    columns = ("job_id", "predicted_category")
    assert to_sorted_tuples(
        predict_categories(corrupted_df).predictions, *columns
    ) == to_sorted_tuples(rows, *columns)


def test_salary_model_beats_median_baseline_without_holdout_leakage(data):
    rows = to_dicts(learning.learn_salary(data.spark, data.path))
    median = statistics.median(row["salary_avg"] for row in split(rows, "train"))
    holdout = split(rows, "holdout")
    error = statistics.median(
        abs(float(row["salary_avg"]) - row["predicted_salary"]) for row in holdout
    )
    assert error <= 0.8 * float(
        statistics.median(abs(row["salary_avg"] - median) for row in holdout)
    )
    assert all(0 < row["predicted_salary"] < float("inf") for row in rows)

    corrupted_df = data["stored_jobs"].withColumn(
        "salary_avg", expr(f"if({HOLDOUT_FILTER}, 1, salary_avg)")
    )
    masked_df = corrupted_df.drop(
        "salary", "salary_min", "salary_max", "job_description"
    )
    columns = ("job_id", "predicted_salary")
    assert to_sorted_tuples(
        predict_salaries(masked_df, data["stored_job_skills"]).predictions, *columns
    ) == to_sorted_tuples(rows, *columns)


def generate_jobs_df(spark, count, **column_exprs):
    """Generate `count` jobs, computing the given columns from SQL expressions over the row index `id`."""
    jobs_df = spark.range(count).selectExpr(
        "string(abs(hash(id))) || '-' || id || abs(hash(id)) % 10 AS job_id", "id"
    )
    return with_missing_columns(
        jobs_df.withColumns({name: expr(sql) for name, sql in column_exprs.items()}),
        schemas.STORED_JOBS,
    )


def test_category_model_learns_all_800_categories(spark):
    jobs_df = generate_jobs_df(
        spark,
        24_000,
        job_category="'c' || id % 800",
        job_title="'Lead role' || id % 800",
        job_description="'Join us'",
    )
    result = predict_categories(jobs_df)
    assert result.scores["accuracy"] == 1
    assert result.predictions.select("predicted_category").distinct().count() == 800


def test_model_too_large_to_broadcast_does_not_shuffle_every_token(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr("jobloom.distribute.BROADCAST_BYTES", 0)
    text = repr(" ".join(f"word{n}" for n in range(50)))
    jobs_df = generate_jobs_df(
        spark,
        4000,
        job_category="'c' || id % 2",
        job_title="'r' || id % 2",
        job_description=text,
    )
    assert predict_categories(jobs_df).scores["accuracy"] == 1
    assert 0 < shuffled("shuffleRecordsWritten") < 10 * 4000


def test_partitions_scale_with_text_size_and_join_strategy_does_not_change_predictions(
    data, monkeypatch
):
    expected = to_sorted_tuples(predict_categories(data["stored_jobs"]).predictions)
    monkeypatch.setattr("jobloom.learning.category.COMMON_VOTES", 100)
    monkeypatch.setattr("jobloom.learning.category.TERMS_PER_TASK", 1500)
    predictions_df = predict_categories(data["stored_jobs"]).predictions
    assert predictions_df.rdd.getNumPartitions() > 20
    assert to_sorted_tuples(predictions_df) == expected


def test_salary_model_learns_salaries_of_10000_employers(spark):
    salary_expr = "decimal(200 + abs(hash(id % 10000)) % 900)"
    jobs_df = generate_jobs_df(
        spark,
        200_000,
        company_name="'e' || id % 10000",
        job_title="'Clerk'",
        salary_avg=salary_expr,
    )
    scores = predict_salaries(
        jobs_df, create_df(spark, schemas.STORED_PAIRS, [])
    ).scores
    assert scores["median_error"] <= 0.4 * scores["baseline_median_error"]


def test_skill_tags_are_learned_without_holdout_leakage(data):
    result = predict_skill_tags(data["stored_jobs"], data["stored_job_skills"])
    holdout = split(to_dicts(result.predictions), "holdout")
    stored, predicted = (
        {(row["job_id"], skill) for row in holdout for skill in row[column]}
        for column in ("stored_skill_ids", "predicted_skill_ids")
    )
    assert result.scores["f1"] == pytest.approx(
        2 * len(stored & predicted) / (len(stored) + len(predicted))
    )
    assert result.scores["f1"] >= 0.8

    masked_result = predict_skill_tags(
        data["stored_jobs"], data["stored_job_skills"].filter(f"NOT {HOLDOUT_FILTER}")
    )
    columns = ("job_id", "predicted_skill_ids")
    assert to_sorted_tuples(masked_result.predictions, *columns) == to_sorted_tuples(
        result.predictions, *columns
    )


@pytest.mark.parametrize("train_rows", [0, 1, 30])
def test_models_handle_empty_single_row_and_constant_training_sets(spark, train_rows):
    labeled_job = {"job_title": "", "job_category": "Food", "salary_avg": Decimal(300)}
    rows = [labeled_job | {"job_id": f"{n}x"} for n in range(train_rows)]
    jobs_df = create_df(
        spark,
        schemas.STORED_JOBS,
        [*rows, labeled_job | {"job_id": "1"}, {"job_id": "", "job_title": "会计"}],
    )
    pairs_df = create_df(spark, schemas.STORED_PAIRS, [{"job_id": "1", "skill_id": 7}])
    assert set(
        to_sorted_tuples(predict_categories(jobs_df).predictions, "predicted_category")
    ) == {("Food" if rows else None,)}
    assert set(
        to_sorted_tuples(
            predict_salaries(jobs_df, pairs_df).predictions, "predicted_salary"
        )
    ) == {(300 if rows else None,)}
    assert to_sorted_tuples(
        predict_skill_tags(jobs_df, pairs_df).predictions, "predicted_skill_ids"
    ) == [([],)] * (train_rows + 2)


def test_role_families_ignore_seniority_and_location_qualifiers(spark):
    # Synthetic titles: three roles with distinct skills, combined with every prefix and suffix.
    roles = {"Pastry Chef": (1, 2), "Database Keeper": (3, 4), "Courier": (5, 6)}
    variants = product(
        roles,
        ("", "Senior ", "Junior ", "Trainee "),
        ("", " (Night Shift)", " - Ring Road #12"),
    )
    title_roles = [
        (f"{prefix}{role}{suffix}", role) for role, prefix, suffix in variants
    ] + [("Senior Diver", UNGROUPED)]
    jobs_df = create_df(
        spark,
        schemas.STORED_JOBS,
        [{"job_id": title, "job_title": title} for title, _ in title_roles],
    )
    pair_rows = [
        {"job_id": title, "skill_id": skill}
        for title, role in title_roles
        for skill in roles.get(role, ())
    ]
    families_df = assign_role_families(
        jobs_df, create_df(spark, schemas.STORED_PAIRS, pair_rows)
    )
    assert to_sorted_tuples(families_df, "job_title", "role_family") == sorted(
        title_roles
    )


def test_role_families_of_stored_jobs_meet_min_size_and_explain_salary_variation(data):
    families = {
        row["job_title"]: row
        for row in to_dicts(learning.role_families(data.spark, data.path))
    }
    jobs = read_input_rows(data.path, "stored_jobs")
    jobs_by_family = defaultdict(list)
    for job in jobs:
        jobs_by_family[families[job["job_title"]]["role_family"]].append(job)
    assert all(
        row["family_jobs"] == len(jobs_by_family[row["role_family"]]) >= 5
        for row in families.values()
    )
    assert len(jobs_by_family[UNGROUPED]) < len(jobs) / 5
    assert {"Aide To The CEO", "Team Member"} <= jobs_by_family.keys()
    assert (
        not {
            "Senior",
            "Junior",
            "Manager",
            "Unit Manager",
            "Lead",
            "Shift",
            "Night",
            "Night Shift",
        }
        & jobs_by_family.keys()
    )

    def get_absolute_deviations(group):
        salaries = [float(job["salary_avg"]) for job in group if job["salary_avg"]]
        return [abs(salary - statistics.median(salaries)) for salary in salaries]

    # Salary is not an input to the grouping, so this is an independent check.
    within_family_deviations = [
        deviation
        for group in jobs_by_family.values()
        for deviation in get_absolute_deviations(group)
    ]
    assert statistics.median(within_family_deviations) < 0.85 * statistics.median(
        get_absolute_deviations(jobs)
    )


def test_terms_removed_from_vocabulary_are_rediscovered(data):
    held_out_terms = {
        "pivot sheets",
        "coaching",
        "call handling",
        "serpolang",
        "route planning",
        "triage",
    }
    full_vocab = data.vocabulary()
    reduced_vocab = replace(
        full_vocab,
        skill=tuple(
            rule for rule in full_vocab.skill if rule.term not in held_out_terms
        ),
    )
    candidates = dict(
        to_sorted_tuples(
            discover_skill_terms(data["stored_jobs"], reduced_vocab),
            "term",
            "closest_skill",
        )
    )
    assert held_out_terms <= candidates.keys()
    skill_by_term = {rule.term: rule.maps_to for rule in full_vocab.skill}
    synonyms = {term: skill for term, skill in candidates.items() if skill}
    assert synonyms == {
        term: skill_by_term[term]
        for term in ("pivot sheets", "call handling", "route planning", "triage")
    }
    assert not any(
        f" {term} " in f" {other} " for term, other in permutations(candidates, 2)
    )
    assert len(candidates) < 30
    assert not any(
        brute_force.match_skills(term, reduced_vocab.skill) for term in candidates
    )
