"""Predict salaries for postings that do not list one."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from jobloom.distribute import broadcast_if_measured_small, spread
from jobloom.learning.features import (
    HOLDOUT,
    TRAIN,
    PredictionResult,
    data_split,
    in_split,
    prefix_elements,
    words,
)
from jobloom.model import with_skill_ids
from jobloom.storage import materialize

ATTRIBUTES = ("job_category", "location", "employment_type", "experience_level")

# Pseudo-count that shrinks a single-job group's effect towards zero. The shrinkage decays as the group grows.
SHRINKAGE_JOBS = 3

# A salary that differs from its prediction by this factor gets half weight; a 10x parsing error gets almost none.
HALF_WEIGHT_FACTOR = 1.5
_SMALLEST, _LARGEST = 0.01, 1e10


def predict_salaries(
    jobs: DataFrame,
    job_skills: DataFrame,
    num_iterations: int = 2,
    hash_buckets: int = 1024,
) -> PredictionResult:
    """Predict each job's monthly salary from its employer, title, attributes and skills.

    Salary effects are multiplicative, so the model fits log salary. A ridge regression over hashed title words,
    attributes and skills separates correlated effects. Each iteration reweights jobs by their residual from the
    previous prediction (initially the mean), which makes the fit robust to misparsed amounts. The remaining
    residuals are then fitted with lookup tables of effects per employer, location, category, title word and skill,
    regardless of cardinality.
    """
    salary = col("salary_avg").cast("double")
    title_and_skill_terms = array_distinct(
        concat(words("job_title"), prefix_elements(col("skill_ids"), "skill"))
    ).alias("traits")
    columns = [
        "job_id",
        data_split(salary > 0),
        "salary_avg",
        "company_name",
        *ATTRIBUTES,
        title_and_skill_terms,
    ]
    dataset = materialize(
        with_skill_ids(spread(jobs), job_skills).select(*columns)
    ).withColumn("label", log(salary))
    mean_log_salary, median_salary = (
        dataset.filter(in_split(TRAIN))
        .agg(avg("label"), percentile_approx(salary, 0.5))
        .first()
    )

    estimates = dataset.withColumn("prediction", lit(mean_log_salary).cast("double"))
    if mean_log_salary is not None:
        terms = concat(
            "traits", array(*(concat_ws(":", lit(name), name) for name in ATTRIBUTES))
        )
        hashing_tf = HashingTF(
            numFeatures=hash_buckets, inputCol="terms", outputCol="features"
        )
        features_df = hashing_tf.transform(dataset.withColumn("terms", terms))
        estimates = features_df.withColumn("prediction", lit(mean_log_salary))
        regression = LinearRegression(
            solver="normal", regParam=0.001, standardization=False, weightCol="weight"
        )
        for _ in range(num_iterations):
            train_df = estimates.filter(in_split(TRAIN)).select(
                "features", "label", _robust_weight().alias("weight")
            )
            estimates = regression.fit(train_df).transform(features_df)

        estimates = materialize(estimates.drop("features", "terms"))
        for name in ("company_name", "location", "job_category"):
            estimates = _apply_group_effects(
                estimates.join(_compute_group_effects(estimates, name), name, "left")
            )
        exploded_df = estimates.withColumn("trait", explode("traits"))
        term_effects = exploded_df.join(
            _compute_group_effects(exploded_df, "trait"), "trait"
        )
        mean_effects = term_effects.groupBy("job_id").agg(avg("effect").alias("effect"))
        estimates = _apply_group_effects(estimates.join(mean_effects, "job_id", "left"))

    clipped_salary = F.round(
        least(greatest(exp("prediction"), lit(_SMALLEST)), lit(_LARGEST)), 2
    )
    predicted_salary = when(isnotnull("prediction"), clipped_salary).alias(
        "predicted_salary"
    )
    predictions = materialize(
        estimates.select("job_id", "data_split", "salary_avg", predicted_salary)
    )

    def median_absolute_error(estimate: Column) -> Column:
        return percentile_approx(F.abs(salary - estimate), 0.5)

    metrics = predictions.filter(in_split(HOLDOUT)).agg(
        median_absolute_error(col("predicted_salary")).alias("median_error"),
        median_absolute_error(lit(median_salary)).alias("baseline_median_error"),
    )
    return PredictionResult(predictions, metrics.first().asDict())


def _robust_weight() -> Column:
    return 1 / (
        1 + ((col("label") - col("prediction")) / math.log(HALF_WEIGHT_FACTOR)) ** 2
    )


def _compute_group_effects(estimates: DataFrame, key: str) -> DataFrame:
    """Compute the shrunken mean training residual per key. Decimals make the sums independent of row order."""
    residual = col("label") - col("prediction")
    job_count = count("*")
    residual_sum, weight_sum = (
        F.sum(value.cast("decimal(18,9)")).cast("double")
        for value in (_robust_weight() * residual, _robust_weight())
    )
    effect = (
        (residual_sum / (weight_sum + SHRINKAGE_JOBS / sqrt(job_count)))
        .cast("decimal(18,9)")
        .alias("effect")
    )
    return broadcast_if_measured_small(
        materialize(estimates.filter(in_split(TRAIN)).groupBy(key).agg(effect))
    )


def _apply_group_effects(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "prediction", col("prediction") + coalesce("effect", lit(0))
    ).drop("effect")
