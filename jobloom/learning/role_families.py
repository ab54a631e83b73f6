"""Group differently worded job titles into role families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    log,
    mode,
    split,
    struct,
    when,
)

from jobloom.distribute import (
    broadcast_if_measured_small,
    get_first_row_per_key,
    with_group_aggregates,
)
from jobloom.functions.means import safe_mean
from jobloom.functions.names import standardize_title
from jobloom.learning.features import prefix_elements, word_ngrams, words
from jobloom.model import with_skill_ids
from jobloom.storage import materialize

UNGROUPED = "(Ungrouped)"


def assign_role_families(
    jobs: DataFrame, job_skills: DataFrame, min_jobs: int = 5, max_ngram_size: int = 8
) -> DataFrame:
    """Assign each title a `role_family`, along with the family's title count, job count and mean salary.

    Words such as `Senior` or `Night Shift` occur in all kinds of jobs, whereas `Database Keeper` jobs have a
    distinctive distribution of skills and categories. A title's family is therefore its n-gram, of up to
    `max_ngram_size` words, whose jobs diverge most from the overall market. A phrase is treated as a qualifier and
    excluded if most of its jobs rank another phrase higher. Titles with no such n-gram fall back to a phrase that
    also occurs as a full title, such as `Team Member`, and then to a general family for the category. Every family
    has at least `min_jobs` jobs, and the remaining titles stay ungrouped. No pairwise title comparison is needed.
    """
    category = array(concat_ws(":", lit("category"), "job_category"))
    job_features = materialize(
        with_skill_ids(jobs, job_skills).select(
            "job_title",
            "job_category",
            "salary_avg",
            array_join(words("job_title"), " ").alias("wording"),
            concat(prefix_elements(col("skill_ids"), "skill"), category).alias(
                "traits"
            ),
        )
    )
    titles = job_features.groupBy("job_title", "wording").agg(
        F.count("*").alias("job_count"),
        F.sum("salary_avg").alias("salary_sum"),
        F.count("salary_avg").alias("salaried_jobs"),
        mode("job_category", deterministic=True).alias("job_category"),
    )
    titles = materialize(titles)
    phrase_scores = broadcast_if_measured_small(
        materialize(_score_phrases(job_features, min_jobs, max_ngram_size))
    )
    title_ngrams = titles.select(
        "job_title", "job_count", _explode_ngrams(max_ngram_size)
    )
    scored_ngrams = materialize(title_ngrams.join(phrase_scores, "phrase"))
    total_jobs = F.sum("job_count")
    roles = (
        _select_best_phrase(scored_ngrams)
        .groupBy("phrase")
        .agg((2 * total_jobs >= F.max("jobs")).alias("is_role"))
        .filter("is_role")
    )

    # Fallbacks get negative scores so that role phrases always rank higher.
    full_titles = titles.groupBy(col("wording").alias("phrase")).agg(
        total_jobs.alias("jobs")
    )
    full_titles = full_titles.filter((col("phrase") != "") & (col("jobs") > 1))
    category_fallback = concat("job_category", lit(" (general)")).alias("phrase")
    candidates = materialize(
        scored_ngrams.join(roles, "phrase", "left_semi")
        .unionByName(
            title_ngrams.join(full_titles, "phrase").withColumn(
                "score", -1 / col("jobs")
            )
        )
        .drop("jobs")
        .unionByName(
            titles.select(
                "job_title", "job_count", category_fallback, lit(-2.0).alias("score")
            )
        )
    )

    # Drop phrases that rank first for too few jobs. Reassigning those jobs can only grow the remaining families.
    top_phrase_counts = (
        _select_best_phrase(candidates).groupBy("phrase").agg(total_jobs.alias("jobs"))
    )
    best_phrases = _select_best_phrase(
        candidates.join(
            top_phrase_counts.filter(col("jobs") >= min_jobs), "phrase", "left_semi"
        )
    )
    assignments = best_phrases.select(
        "job_title", standardize_title("phrase").alias("role_family")
    )
    families = with_group_aggregates(
        materialize(
            titles.join(assignments, "job_title", "left").fillna(
                {"role_family": UNGROUPED}
            )
        ),
        "role_family",
        "job_title",
        family_titles=F.count("*"),
        family_jobs=F.sum("job_count"),
        family_salary_sum=F.sum("salary_sum"),
        family_salaried_jobs=F.sum("salaried_jobs"),
    )
    family_salary = safe_mean(
        col("family_salary_sum"), col("family_salaried_jobs")
    ).alias("family_salary_usd")
    return families.select(
        "job_title",
        "job_count",
        "role_family",
        "family_titles",
        "family_jobs",
        "family_salaried_jobs",
        family_salary,
    )


def _explode_ngrams(max_ngram_size: int) -> Column:
    return explode(word_ngrams(split("wording", " "), max_ngram_size)).alias("phrase")


def _select_best_phrase(candidates: DataFrame) -> DataFrame:
    """Return the top-scoring phrase per title. Ties go to the longer phrase, which makes a better family name."""
    return get_first_row_per_key(
        candidates, "job_title", struct(-col("score"), -length("phrase"), "phrase")
    )


def _score_phrases(
    job_features: DataFrame, min_jobs: int, max_ngram_size: int
) -> DataFrame:
    """Score each phrase by the KL divergence of its features from the market's, weighted by its log job count."""
    feature_counts = (
        job_features.select("wording", explode("traits").alias("trait"))
        .groupBy("wording", "trait")
        .count()
    )
    count = col("count")
    market_counts = materialize(
        feature_counts.groupBy("trait").agg(F.sum(count).alias("count"))
    )
    market_shares = market_counts.select(
        "trait",
        (count / market_counts.agg(F.sum(count)).scalar()).alias("market_share"),
    )

    total = F.sum(count)
    job_count = F.sum(when(col("trait").startswith("category"), count))
    divergence = F.sum(count * log(count / col("market_share"))) / total - log(total)
    # Small samples diverge by chance alone, though rarely by more than this.
    bias_correction = 2 * F.count("*") / total
    return (
        feature_counts.filter(col("wording") != "")
        .select(_explode_ngrams(max_ngram_size), "trait", count)
        .groupBy("phrase", "trait")
        .agg(F.sum(count).alias("count"))
        .join(broadcast_if_measured_small(market_shares), "trait")
        .groupBy("phrase")
        .agg(
            job_count.alias("jobs"),
            F.round((divergence - bias_correction) * log(job_count), 6).alias("score"),
        )
        .filter((col("jobs") >= min_jobs) & (col("score") > 0))
    )
