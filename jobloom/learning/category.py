"""Job category classification from title and description."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    log,
    octet_length,
    size,
    struct,
)

from jobloom.distribute import (
    broadcast_if_measured_small,
    get_first_row_per_key,
    apply_bloom_filter,
    spread,
)
from jobloom.functions.labels import OTHER_CATEGORY
from jobloom.learning.features import (
    HOLDOUT,
    TRAIN,
    PredictionResult,
    data_split,
    in_split,
    prefix_elements,
    words,
)
from jobloom.storage import materialize

# Smoothing pseudo-count added to each term's job count, so that a rare term cannot get a high weight by chance.
SMOOTHING_JOBS = 3

# Limits on broadcast votes for the most frequent terms: row count, and term plus category bytes. The rest are shuffled.
COMMON_VOTES = 50_000
COMMON_VOTE_BYTES = 160

# Target number of terms per task, since each task holds an aggregation buffer for every job and category pair.
TERMS_PER_TASK = 1_000_000


def predict_categories(
    jobs: DataFrame, min_significance: float = 3.0
) -> PredictionResult:
    """Predict a category for every job, training on jobs that have a category other than `Other`.

    Each term in a job votes for the categories in which it is overrepresented. The model is a table of these votes
    applied with a join, so neither the vocabulary size nor the number of categories is limited. Jobs with no votes
    fall back to the majority category.
    """
    category = col("job_category")
    terms = array_distinct(
        concat(
            prefix_elements(words("job_title"), "title"),
            words("job_title"),
            words("job_description"),
        )
    )
    features_df = materialize(
        spread(jobs).select(
            "job_id",
            data_split(category != OTHER_CATEGORY),
            category,
            terms.alias("terms"),
        )
    )
    train_df = features_df.filter(in_split(TRAIN))
    category_counts = materialize(
        train_df.groupBy(category).agg(count("*").alias("category_jobs"))
    )
    majority_category = (
        category_counts.orderBy(desc("category_jobs"), category)
        .select(category)
        .limit(1)
        .scalar()
    )

    category_scores = (
        _join_term_votes(
            features_df.select("job_id", "terms"),
            materialize(
                _compute_term_votes(train_df, category_counts, min_significance)
            ),
        )
        .groupBy("job_id", category.alias("winner"))
        .agg(F.sum("weight").alias("weight"))
    )
    top_categories = get_first_row_per_key(
        category_scores, "job_id", struct(-col("weight"), "winner")
    )
    predicted = coalesce("winner", majority_category).alias("predicted_category")
    predictions = materialize(
        features_df.join(top_categories, "job_id", "left").select(
            "job_id", "data_split", category, predicted
        )
    )
    metrics = predictions.filter(in_split(HOLDOUT)).agg(
        avg((category == col("predicted_category")).cast("int")).alias("accuracy"),
        avg((category == majority_category).cast("int")).alias("baseline_accuracy"),
    )
    return PredictionResult(predictions, metrics.first().asDict())


def _join_term_votes(jobs: DataFrame, votes: DataFrame) -> DataFrame:
    """Join each job's `terms` to their votes, partitioned by job with a partition count that scales with term count.

    Votes for frequent terms use a broadcast join. Only rarer terms that pass a Bloom filter are shuffled
    individually, so a large vocabulary does not force a shuffle of every job and term pair.
    """
    broadcastable_votes = votes.filter(
        octet_length("term") + octet_length("vote.job_category") <= COMMON_VOTE_BYTES
    )
    most_frequent = broadcastable_votes.orderBy(
        desc("term_jobs"), "term", "vote"
    ).limit(COMMON_VOTES)
    common_votes = broadcast(materialize(most_frequent.select("term", "vote")))
    rare_votes = votes.join(common_votes, ["term", "vote"], "left_anti").select(
        "term", col("vote").alias("rare_vote")
    )
    job_terms = jobs.select("job_id", explode("terms").alias("term"))
    rare_job_votes = (
        apply_bloom_filter(job_terms, "term", rare_votes.select("term"))
        .join(rare_votes, "term")
        .drop("term")
    )

    term_count = jobs.agg(F.sum(size("terms"))).first()[0] or 0
    num_partitions = max(
        jobs.sparkSession.sparkContext.defaultParallelism,
        term_count // TERMS_PER_TASK + 1,
    )
    return (
        jobs.unionByName(rare_job_votes, allowMissingColumns=True)
        .repartition(num_partitions, "job_id")
        .select("job_id", "rare_vote", explode_outer("terms").alias("term"))
        .join(common_votes, "term", "left")
        .select("job_id", coalesce("vote", "rare_vote").alias("vote"))
        .filter(isnotnull("vote"))
        .select("job_id", "vote.*")
    )


def _compute_term_votes(
    train_df: DataFrame, category_counts: DataFrame, min_significance: float
) -> DataFrame:
    """Compute a `vote` for each predictive term and category, weighted by its observed share above the expected share.

    The excess over the expected count must be at least half of the term's jobs, or reach a Poisson log-likelihood
    ratio of `min_significance`. Terms that appear in every job therefore get no vote and cannot become hot join keys.
    Weights are integers, so their sums do not depend on how the rows are partitioned.
    """
    observed = col("count")
    term_jobs = col("term_jobs")
    expected = (
        term_jobs
        * col("category_jobs")
        / category_counts.agg(F.sum("category_jobs")).scalar()
    )
    significance = observed * log(observed / expected) - observed + expected
    weight = ceil(
        1e6 * ((observed - expected) / (term_jobs + SMOOTHING_JOBS)) ** 2
    ).alias("weight")
    return (
        train_df.select(explode("terms").alias("term"), "job_category")
        .groupBy("term", "job_category")
        .count()
        .withColumn("term_jobs", F.sum(observed).over(Window.partitionBy("term")))
        .join(broadcast_if_measured_small(category_counts), "job_category")
        .filter(
            (observed > expected)
            & (
                (significance >= min_significance)
                | (observed - expected >= term_jobs / 2)
            )
        )
        .select("term", term_jobs, struct("job_category", weight).alias("vote"))
    )
