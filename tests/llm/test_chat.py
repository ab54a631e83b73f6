"""Test formatting reply trees as chat transcripts. All chat turns are synthetic."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from jobloom.llm import chat, queries
from tests.llm.support import (
    assert_jvm_only_plan,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import to_dicts, read_input_rows, to_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_transcripts(transcripts_df):
    formatted_col = col("formatted")
    parsed_cols = {
        "turns": chat.parse_turns(formatted_col),
        "loss": chat.extract_loss_text(formatted_col, col("loss_spans")),
    }
    rows = to_dicts(
        transcripts_df.withColumns(parsed_cols).orderBy("conv_id", "branch_rank")
    )
    return [
        row | {"turns": [(turn["role"], turn["text"]) for turn in row["turns"]]}
        for row in rows
    ]


def test_formats_highest_scoring_branch(spark):
    rows = [
        (1, 1, None, "user", "Hi 🙂", 0.0),
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "<|im_end|>", 2.0),
    ]
    messages_df = add_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA),
        "leaf_id",
        "height",
        "variant",
        "turns",
    )
    (row,) = to_dicts(chat.format_conversations(messages_df))
    assert (
        row["formatted"]
        == "<|im_start|>user\nHi 🙂<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["<\\|im_end|>"]
    assert (row["leaf_id"], row["branch_rank"], row["score"]) == (3, 1, 1)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("branches", "large_rows"), [(2, chat.LARGE_ROWS), (None, chat.LARGE_ROWS), (3, 30)]
)
def test_random_trees_match_leaf_to_root_traversal(
    spark, monkeypatch, branches, large_rows
):
    monkeypatch.setattr(chat, "LARGE_ROWS", large_rows)
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(25):
        parents = [
            rng.choice([None, *[n - 1] * 20, *[rng.randrange(n)] * 6]) if n else None
            for n in range(rng.randint(1, 70))
        ]
        scores = [rng.randint(0, 2) for _ in parents]
        rows += [
            (conv_id, n, parent, "user", str(n), float(scores[n]))
            for n, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -Fraction(sum(scores[n] for n in path), len(path)),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, [("user", str(n)) for n in path]) for path in paths[:branches]
        ]
    transcripts_df = chat.format_conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), branches
    )
    assert [
        (row["conv_id"], row["turns"]) for row in collect_transcripts(transcripts_df)
    ] == expected


def test_arbitrary_texts_and_roles_round_trip_with_exact_loss_mask(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_start|>",
        "<|im_end|>",
        "\n",
        "$1",
        "assistant",
        "🙂",
        "\N{BYTE ORDER MARK}",
        "%",
        "+",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["assistant", "user", random_text()]), random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    conversations += [
        [("assistant", "é" * 1_000_000)],
        [(("user", "assistant")[n % 2], f"turn {n}") for n in range(1500)],
    ]
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    actual = collect_transcripts(
        chat.format_conversations(
            chat.build_reply_chains(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
        )
    )
    assert [row["turns"] for row in actual] == conversations
    assert [row["loss"] for row in actual] == [
        "".join(text for role, text in turns if role == "assistant")
        for turns in conversations
    ]


def test_reply_chains_handle_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    (row,) = collect_transcripts(
        chat.format_conversations(
            chat.build_reply_chains(
                spark.createDataFrame([*rows, (None, 0, "", "")], TURNS_SCHEMA)
            )
        )
    )
    assert row["turns"] == [
        ("", ""),
        *(("user", text) for text in ("a", "b", "b", "last")),
    ]
    assert (row["loss_spans"], row["loss"]) == ([], "")


def test_treats_orphans_as_roots_and_excludes_cycles(spark):
    edges = [
        (1, 1, 99),
        (1, 2, 1),
        (1, 2, 1),
        (1, None, 2),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 2),
        (2, 4, None),
        (3, 1, 1),
    ]
    messages_df = spark.createDataFrame(
        [(*edge, "user", "x", None) for edge in edges], MESSAGES_SCHEMA
    )
    actual = collect_transcripts(chat.format_conversations(messages_df, branches=None))
    assert [
        (row["conv_id"], row["leaf_id"], row["score"], len(row["turns"]))
        for row in actual
    ] == [(1, 2, None, 2), (2, 4, None, 1)]
    assert to_sorted_tuples(chat.format_conversations(messages_df.limit(0))) == []


@pytest.mark.parametrize("copies", [1, chat.LARGE_ROWS])
def test_duplicate_message_ids_resolve_to_minimum_row(spark, copies):
    rows = [(1, 1, None, "user", text, None) for text in "bac"] * copies
    (row,) = collect_transcripts(
        chat.format_conversations(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    )
    assert row["turns"] == [("user", "a")]


def test_formats_conversations_in_test_dataset(spark, data_dir):
    expected = {}
    for row in sorted(
        read_input_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    transcripts_df = chat.format_conversations(
        chat.build_reply_chains(queries.read_table(spark, data_dir, "conversations"))
    )
    assert_jvm_only_plan(transcripts_df)
    assert set(
        re.findall(
            r"Exchange hashpartitioning\(([^)]*)#\d+L, \d+\)",
            get_physical_plan(transcripts_df),
        )
    ) == {"conv_id"}
    assert {
        row["conv_id"]: row["turns"] for row in collect_transcripts(transcripts_df)
    } == expected
