"""Discover phrases that occur in the same contexts as known skills in job descriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    least,
    lit,
    log1p,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from jobloom.distribute import (
    broadcast_if_measured_small,
    get_first_row_per_key,
    spread,
)
from jobloom.functions.skills import find_skills, build_terms_pattern
from jobloom.functions.text import (
    NON_WORD_CHAR,
    WORD_CHAR,
    empty_if_null,
    normalize_long_text_whitespace,
)
from jobloom.learning.features import prefix_elements, word_ngrams
from jobloom.storage import materialize
from jobloom.vocabulary import Vocabulary

# Pseudo-count of non-skill mentions per context, so rare contexts cannot score highly by chance.
SMOOTHING_COUNT = 5
TYPICAL_WEIGHT = 0.5

# A context with fewer distinct known terms, such as `staff ... .` around `mentoring`, is just a fixed expression.
MIN_CONTEXT_TERMS = 3

# Pseudo-count that smooths a skill's features towards the market, and the minimum log-likelihood ratio against it.
MARKET_TRAITS = 50
MIN_EVIDENCE = 5

# A term that co-occurs with a skill in more than this share of its jobs is related to the skill, not a synonym.
MAX_COOCCURRENCE_SHARE = 0.1

# In lowercased text, each known term is replaced by a single token: this prefix followed by the term's first word.
_KNOWN_TERM_MARKER = "SKILL"
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]++(?:[-&.'][\p{L}\p{M}\p{N}_]++|,\d++)*+|[,;:.!?()/]"
)
_CANDIDATE_WORD_PATTERN = rf"(?!{_KNOWN_TERM_MARKER})\d*+\p{{L}}[^ ]*+"


def discover_skill_terms(
    jobs: DataFrame,
    vocabulary: Vocabulary,
    min_mentions: int = 3,
    min_score: float = 0.2,
    max_ngram_size: int = 3,
) -> DataFrame:
    """Return unknown phrases of up to `max_ngram_size` words as candidate skill terms, and flag likely synonyms.

    A context is the pair of tokens around a phrase, such as a comma and `and`. Its weight is the fraction of its
    occurrences that surround a known term, and a phrase's `score` is the mean weight over all its mentions. A
    candidate must also occur in at least one context typical of skills; `context_count` is the number of these.
    When one candidate contains another, only the one with more support is kept.

    A synonym occurs in the same categories and with the same other skills as its skill, but rarely co-occurs with
    the skill itself. `closest_skill` is the skill that best fits a term's jobs by those criteria, and `evidence` is
    its log-likelihood ratio against the overall market. Both are null for terms that appear to be new skills.
    """
    job_features = materialize(_build_job_features(jobs, vocabulary))
    scored_terms = materialize(
        _score_phrases(materialize(_count_term_contexts(job_features, max_ngram_size)))
        .filter(col("mention_count") >= min_mentions)
        .filter(col("context_count") > 0)
        .filter(col("score") >= min_score)
    )
    candidates = materialize(
        scored_terms.join(
            _find_dominated_variants(scored_terms, max_ngram_size), "term", "left_anti"
        )
    )
    mentions = job_features.select(
        "traits", _explode_ngrams("tokens", max_ngram_size).alias("term")
    )
    mentions = mentions.join(
        broadcast_if_measured_small(candidates), "term", "left_semi"
    )
    return candidates.join(_find_closest_skills(mentions, job_features), "term", "left")


def _build_job_features(jobs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each job's `tokens` with known terms marked, its known `skills`, and `traits` (skills plus category)."""
    text = concat(lit(" "), lower(normalize_long_text_whitespace("job_description")))
    # Mask the title and employer: postings repeat them, often after a colon where they look like requirements.
    for column_name in ("job_title", "company_name"):
        text = replace(text, lower(empty_if_null(column_name)), lit(" . "))
    known_term_pattern = rf"({NON_WORD_CHAR})(?=({WORD_CHAR}*+))(?:{build_terms_pattern(vocabulary.skill)}){WORD_CHAR}*+"
    tokens = regexp_extract_all(
        regexp_replace("text", known_term_pattern, f"$1 {_KNOWN_TERM_MARKER}$2 "),
        lit(_TOKEN_PATTERN),
        0,
    )
    return (
        spread(jobs)
        .select(
            concat_ws(":", lit("category"), "job_category").alias("category"),
            text.alias("text"),
        )
        .withColumn("skills", find_skills(col("text"), vocabulary.skill))
        .select(
            concat_ws(" ", lit(" ."), tokens, lit(".")).alias("tokens"),
            "skills",
            array_append(
                prefix_elements(col("skills"), "skill"), col("category")
            ).alias("traits"),
        )
    )


def _count_term_contexts(job_features: DataFrame, max_ngram_size: int) -> DataFrame:
    """Count the mentions of each known term or candidate n-gram per pair of surrounding tokens."""
    term_patterns = [
        f"{_KNOWN_TERM_MARKER}[^ ]*+",
        *(
            " ".join([_CANDIDATE_WORD_PATTERN] * length)
            for length in range(1, max_ngram_size + 1)
        ),
    ]
    context_windows = (
        regexp_extract_all("tokens", lit(f" (?=([^ ]++ {pattern} [^ ]++))"), 1)
        for pattern in term_patterns
    )
    return (
        job_features.select(explode(concat(*context_windows)).alias("window"))
        .groupBy("window")
        .agg(F.count("*").alias("mentions"))
        .select(
            substring_index("window", " ", 1).alias("before"),
            regexp_extract("window", " (.*) ", 1).alias("term"),
            substring_index("window", " ", -1).alias("after"),
            "mentions",
        )
    )


def _score_phrases(term_contexts: DataFrame) -> DataFrame:
    mentions = col("mentions")
    is_known = col("term").startswith(_KNOWN_TERM_MARKER)
    weight = col("weight")
    known_share = F.sum(when(is_known, mentions)) / (F.sum(mentions) + SMOOTHING_COUNT)
    context_weight = when(count_if(is_known) >= MIN_CONTEXT_TERMS, known_share).alias(
        "weight"
    )
    contexts = materialize(
        term_contexts.groupBy("before", "after").agg(context_weight).filter(weight > 0)
    )
    return (
        term_contexts.filter(~is_known)
        .join(broadcast_if_measured_small(contexts), ["before", "after"], "left")
        .groupBy("term")
        .agg(
            F.sum(mentions).alias("mention_count"),
            count_if(weight >= TYPICAL_WEIGHT).alias("context_count"),
            F.round(F.sum(mentions * weight) / F.sum(mentions), 6).alias("score"),
        )
    )


def _find_dominated_variants(scored_terms: DataFrame, max_ngram_size: int) -> DataFrame:
    rank_key = struct(col("mention_count") * col("score"), F.length("term"), "term")
    subphrases = scored_terms.select(
        rank_key.alias("outer"), _explode_ngrams("term", max_ngram_size).alias("term")
    )
    nested_pairs = subphrases.filter("term != outer.term").join(
        scored_terms.select(rank_key.alias("inner"), "term"), "term"
    )
    return nested_pairs.select(least("outer", "inner")["term"].alias("term"))


def _find_closest_skills(mentions: DataFrame, job_features: DataFrame) -> DataFrame:
    feature = explode("traits").alias("trait")
    count = col("count")
    market_counts = materialize(job_features.select(feature).groupBy("trait").count())
    pseudo_counts = market_counts.select(
        "trait",
        (MARKET_TRAITS * count / market_counts.agg(F.sum(count)).scalar()).alias(
            "imagined"
        ),
    )
    skill_profiles = (
        job_features.select(explode("skills").alias("closest_skill"), "traits")
        .select("closest_skill", feature)
        .filter(col("trait") != concat(lit("skill:"), "closest_skill"))
        .groupBy("closest_skill", "trait")
        .count()
        .join(pseudo_counts, "trait")
        .select(
            "closest_skill",
            "trait",
            log1p(count / col("imagined")).alias("gain"),
            log1p(
                F.sum(count).over(Window.partitionBy("closest_skill")) / MARKET_TRAITS
            ).alias("cost"),
        )
    )
    log_likelihood_ratio = F.sum(count * col("gain")) - F.max("all_traits") * F.max(
        "cost"
    )
    term_feature_counts = materialize(
        mentions.select("term", feature).groupBy("term", "trait").count()
    )
    skill_matches = (
        term_feature_counts.withColumn(
            "all_traits", F.sum(count).over(Window.partitionBy("term"))
        )
        .join(broadcast_if_measured_small(materialize(skill_profiles)), "trait")
        .groupBy("term", "closest_skill")
        .agg(F.round(log_likelihood_ratio, 3).alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    best_matches = get_first_row_per_key(
        skill_matches, "term", struct(-col("evidence"), "closest_skill")
    )

    term_job_count = F.sum(when(col("trait").startswith("category"), count)).over(
        Window.partitionBy("term")
    )
    cooccurrences = term_feature_counts.withColumn(
        "share", count / term_job_count
    ).filter(col("share") > MAX_COOCCURRENCE_SHARE)
    keyed_matches = best_matches.withColumn(
        "trait", concat(lit("skill:"), "closest_skill")
    )
    return keyed_matches.join(cooccurrences, ["term", "trait"], "left_anti").drop(
        "trait"
    )


def _explode_ngrams(text_col: str, max_ngram_size: int) -> Column:
    return explode(word_ngrams(split(text_col, " "), max_ngram_size))
