"""Train a skill tagger on jobs that are already tagged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    size,
    try_divide,
)

from jobloom.distribute import broadcast_if_measured_small, spread
from jobloom.learning.features import (
    HOLDOUT,
    TRAIN,
    PredictionResult,
    data_split,
    in_split,
    word_ngrams,
    words,
)
from jobloom.model import with_skill_ids
from jobloom.storage import materialize

MAX_CUE_WORDS = 2
MIN_CONFIDENCE = 0.7

# Pseudo-count of jobs that contain a phrase but lack the skill, so rare phrases cannot score highly by chance.
SMOOTHING_JOBS = 2


def predict_skill_tags(
    jobs: DataFrame,
    job_skills: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_ngram_size: int = MAX_CUE_WORDS,
) -> PredictionResult:
    """Predict each job's skills from n-grams of up to `max_ngram_size` words associated with a skill in training."""
    tokenized_df = spread(jobs).withColumn(
        "words", words(concat_ws(" ", "job_title", "job_description"))
    )
    train_df = with_skill_ids(
        tokenized_df.select("job_id", data_split(), "words").filter(in_split(TRAIN)),
        job_skills,
    )
    cues = materialize(
        learn_skill_cues(train_df, min_confidence, max_ngram_size).select(
            "phrase", "skill_id"
        )
    )

    cue_matches = tokenized_df.select("job_id", _explode_ngrams(max_ngram_size)).join(
        broadcast_if_measured_small(cues), "phrase"
    )
    labeled_df = with_skill_ids(
        jobs.select("job_id", data_split()), job_skills, "stored_skill_ids"
    )
    predictions = materialize(
        with_skill_ids(labeled_df, cue_matches, "predicted_skill_ids")
    )

    stored_count = F.sum(size("stored_skill_ids"))
    predicted_count = F.sum(size("predicted_skill_ids"))
    true_positives = F.sum(
        size(array_intersect("stored_skill_ids", "predicted_skill_ids"))
    )
    metrics = predictions.filter(in_split(HOLDOUT)).agg(
        try_divide(true_positives, predicted_count).alias("precision"),
        try_divide(true_positives, stored_count).alias("recall"),
        try_divide(2 * true_positives, stored_count + predicted_count).alias("f1"),
    )
    return PredictionResult(predictions, metrics.first().asDict())


def learn_skill_cues(
    train_df: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_ngram_size: int = MAX_CUE_WORDS,
) -> DataFrame:
    """Return the (phrase, skill) pairs that meet `min_confidence`, learned from each job's `words` and `skill_ids`."""
    # Append a null skill to every job so that the same aggregation also counts the total jobs per phrase.
    skill_or_null = explode(array_append("skill_ids", lit(None).cast("long"))).alias(
        "skill_id"
    )
    phrase_job_count = F.max("count").over(Window.partitionBy("phrase"))
    return (
        train_df.select(_explode_ngrams(max_ngram_size), "skill_ids")
        .select("phrase", skill_or_null)
        .groupBy("phrase", "skill_id")
        .count()
        .select(
            "phrase",
            "skill_id",
            (col("count") / (phrase_job_count + SMOOTHING_JOBS)).alias("confidence"),
        )
        .filter(isnotnull("skill_id") & (col("confidence") >= min_confidence))
    )


def _explode_ngrams(max_ngram_size: int) -> Column:
    return explode(word_ngrams("words", max_ngram_size)).alias("phrase")
