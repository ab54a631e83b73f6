"""Named queries that run the corpus operators over full tables. Each query takes `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from jobloom.distribute import spread
from jobloom.errors import ConfigurationError
from jobloom.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    main_text,
    neighbours,
    pii,
    quality,
    urls,
)
from jobloom.llm.pii_candidates import BASE_KINDS
from jobloom.llm.pii_examples import generate_synthetic_examples
from jobloom.llm.segments import JaccardSimilarity
from jobloom.llm.url_examples import generate_seed_urls
from jobloom.storage import require_existing_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

SITE_RULES = (
    urls.UrlRule("net", "/", urls.BLOCK),
    urls.UrlRule("example.net", "/en/", urls.ALLOW),
    urls.UrlRule("example.com", "/de/", urls.BLOCK),
    urls.UrlRule("org", "/fr/", urls.ALLOW),
)

# Independent DuckDB reference implementation of `near_duplicate_classes`, using a self-join on all shingles.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(
        require_existing_path(spark, f"{data_dir}/{name}.parquet")
    )


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual byte-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {RANKS_FILE}"
        )
    return bpe.Ranks.from_file(os.path.join(tokenizer_dir, RANKS_FILE))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and connected component at Jaccard similarity >= 0.85."""
    components_df = jaccard.find_similarity_components(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(words=4, percent=85)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds for evaluation."""
    is_held_out = _assign_fold(5) == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = quality.score_quality(spread(documents), model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = main_text.extract_main_text(
        spread(pages), main_text.fit_main_text_model(pages)
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `SITE_RULES`, falling back to a model trained on the seed URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = urls.classify_urls(
        pages, urls.fit_url_model(generate_seed_urls(spark)), SITE_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.encode(documents, load_multilingual_ranks(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the spans that match a strict format."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_pii(
        documents, pii.fit_pii_model(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and identify the matching item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out one of four folds for evaluation."""
    is_held_out = _assign_fold(4) == 2
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(~is_held_out))
    predictions_df = language.identify_language(
        spread(documents.select("doc_id", "text")), model
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
