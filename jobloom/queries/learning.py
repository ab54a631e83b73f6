"""Queries for ML predictions and suggestions based on the stored jobs. Holdout scores are logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobloom.learning import category, salary, skill_tags, skill_terms
from jobloom.learning import role_families as families
from jobloom.learning.features import PredictionResult
from jobloom.sources.tables import DataFolder

logger = logging.getLogger(__name__)


def learn_job_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every job, including those the keyword rules classified as `Other`."""
    return _report_and_get_predictions(
        "categories",
        category.predict_categories(DataFolder(spark, data_dir)["stored_jobs"]),
    )


def learn_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a monthly salary for every job, including those with no stated salary."""
    data = DataFolder(spark, data_dir)
    return _report_and_get_predictions(
        "salaries",
        salary.predict_salaries(data["stored_jobs"], data["stored_job_skills"]),
    )


def learn_skill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict skills for every job by training on the stored job-skill pairs, without a keyword list."""
    data = DataFolder(spark, data_dir)
    return _report_and_get_predictions(
        "skill tags",
        skill_tags.predict_skill_tags(data["stored_jobs"], data["stored_job_skills"]),
    )


def role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title to a role family, with the family's job count and average salary."""
    data = DataFolder(spark, data_dir)
    return families.assign_role_families(data["stored_jobs"], data["stored_job_skills"])


def discover_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest candidate phrases to add to the vocabulary as new skills or synonyms."""
    data = DataFolder(spark, data_dir)
    return skill_terms.discover_skill_terms(data["stored_jobs"], data.vocabulary())


def _report_and_get_predictions(
    target_name: str, result: PredictionResult
) -> DataFrame:
    logger.info("Holdout scores for %s: %s", target_name, result.scores)
    return result.predictions
