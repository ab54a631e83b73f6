"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

`sf_dir` contains the tables `documents`, `labels` and `benchmark`. Each stage reads the full output of the previous
stage, and all but the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from jobloom.distribute import spread
from jobloom.llm import bpe, decontamination, jaccard, pii, quality
from jobloom.llm.pii_examples import generate_synthetic_examples
from jobloom.llm.queries import load_multilingual_ranks, read_table
from jobloom.storage import new_shared_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a compression-based classifier trained on the labelled documents."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_high_quality(spread(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, jaccard.NEAR_DUPLICATE_SIMILARITY)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`."""
    redacted = pii.redact(
        spread(docs), pii.fit_pii_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode back to the original text)."""
    encoded = bpe.encode(spread(docs), load_multilingual_ranks(), round_trip=True)
    matches_original = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.withColumn("round_trips", matches_original).drop("decoded")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("pii", redact_pii),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to a new directory under `spark.checkpoint.dir`.

    Null and empty texts pass every stage and produce no tokens. Duplicate rows are reduced to one, and identical
    texts keep the lowest id. Extra columns are passed through, and an empty table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_shared_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
