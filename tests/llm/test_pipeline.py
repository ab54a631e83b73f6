"""End-to-end tests for the corpus pipeline, using stored documents with injected synthetic cases."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jobloom.llm import bpe, queries
from tests.support import to_dicts, read_input_rows, to_sorted_tuples


@pytest.fixture
def corpus(small_dir, tmp_path):
    """Return a function that writes the given documents to a data directory and returns its path."""

    def write_corpus(rows):
        for name in ("labels", "benchmark"):
            shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
        schema = pq.read_schema(f"{small_dir}/documents.parquet").append(
            pa.field("score", pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_handles_injected_cases_and_preserves_other_documents(
    spark, small_dir, data_dir, corpus
):
    stored_docs = read_input_rows(small_dir, "documents")
    benchmark_text = read_input_rows(small_dir, "benchmark")[0]["text"]
    longest_turns = sorted(
        {row["text"] for row in read_input_rows(data_dir, "conversations")}, key=len
    )[-4:]
    clean_text, duplicate_text, contaminated_text, pii_text = longest_turns
    injected_texts = {
        1000: clean_text,
        1001: duplicate_text,
        1002: duplicate_text,
        1003: f"{duplicate_text} and more",
        1004: f"{contaminated_text} {benchmark_text}",
        1005: f"{pii_text} jo@post.example",
        1006: " ".join(
            f"{word}{symbol * 3}"
            for word, symbol in zip(clean_text.split(), "$%&*" * 999, strict=False)
        ),
        1007: None,
        1008: "",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "score": "own"}
        for doc_id, text in injected_texts.items()
    ]
    result_df = corpus_pipeline.run(spark, corpus([*stored_docs, *rows, rows[0]]))

    expected = [
        (1000, clean_text),
        (1001, duplicate_text),
        (1005, f"{pii_text} [EMAIL]"),
        (1007, None),
        (1008, ""),
    ]
    assert (
        to_sorted_tuples(result_df.filter("score = 'own'"), "doc_id", "text")
        == expected
    )
    assert result_df.columns == [
        *stored_docs[0],
        "score",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result_df.count() > 0.7 * len(stored_docs)
    for row in to_dicts(
        bpe.decode(result_df, queries.load_multilingual_ranks()).dropna(subset="text")
    ):
        assert (row["decoded"].decode(), row["n_chars"], row["round_trips"]) == (
            row["text"],
            len(row["text"]),
            True,
        )


def test_empty_corpus_returns_empty_result(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()
