"""Build chat transcripts from reply trees in Spark SQL.

Self-joins enumerate every root-to-leaf path, the paths of a conversation are ranked by score, and each
selected path becomes one transcript:

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

In message text, each `<|` is escaped by inserting a backslash, including any that already contain backslashes. This
prevents marker injection and lets `parse_turns` recover every text exactly. Roles are URL-encoded.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc_nulls_last,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from jobloom.distribute import with_rank
from jobloom.llm.expressions import between, to_code_points, let, prefix_scan
from jobloom.llm.frames import text_or_empty
from jobloom.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Conversations with more rows are never collected in a single task. This affects the query plan, not the result.
LARGE_ROWS = 1000

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "leaf_id"]
_RANKED_BRANCH_COLUMNS = [*_BRANCH_KEY, "branch_rank", "score"]


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (conv_id, turn, role, text) to trees in which each row replies to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties sort by role and text prefix.
    """
    turns_df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Break ties on a short key so that path enumeration does not shuffle the full texts.
    order = asc_nulls_last("turn"), "role", left("text", lit(16)), xxhash64("text")
    numbered_df = turns_df.withColumn(
        "message_id", row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    )
    parent_id = nullif(col("message_id") - 1, lit(0)).alias("parent_id")
    return numbered_df.select(
        *_MESSAGE_KEY, parent_id, "role", "text", lit(0).alias("score")
    )


def format_conversations(
    messages: DataFrame, branches: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top `branches` paths of each conversation as transcripts, or all paths if it is None.

    `messages` has conv_id, message_id, parent_id, role, text and score; other columns are ignored. A path's score
    is the mean of its non-null scores. Ties go to the longer path and then to the smallest leaf id. The result has
    conv_id, leaf_id, branch_rank, score, `formatted`, and `loss_spans`: the start and end, in code points, of each
    text with role `loss_role`.

    Null roles and texts are treated as empty. A message whose parent is null or missing is a root. Messages with a
    null conv_id or message_id, and those that cannot reach a root, are excluded. Rows with duplicate ids are
    merged into one message using their minimum values.
    """
    valid_df = messages.dropna(subset=_MESSAGE_KEY)
    score = F.min(col("score").try_cast("decimal(28,10)")).alias("score")
    parent_id = F.min("parent_id").alias("parent_id")
    row_count = count("*").alias("copies")
    tree_df = materialize(
        valid_df.groupBy(*_MESSAGE_KEY).agg(parent_id, score, row_count)
    )
    branches_df = materialize(_select_best_branches(tree_df, branches))
    large_convs_df = materialize(
        tree_df.groupBy("conv_id")
        .agg(F.sum("copies").alias("size"))
        .filter(col("size") > LARGE_ROWS)
    )

    turn = struct(
        concat(lit(TURN_START), url_encode(text_or_empty("role")), lit("\n")).alias(
            "head"
        ),
        regexp_replace(text_or_empty(), r"<(\\*+)\|", r"<\\$1|").alias("body"),
        (text_or_empty("role") == loss_role).alias("learnt"),
    )
    message_turns_df = valid_df.select(*_MESSAGE_KEY, turn.alias("turn"))
    if large_convs_df.isEmpty():
        turns = _collect_turns_by_conversation(branches_df, message_turns_df)
    else:
        small_dfs, large_dfs = (
            [
                df.join(large_convs_df, "conv_id", how)
                for df in (branches_df, message_turns_df)
            ]
            for how in ("anti", "semi")
        )
        turns = _collect_turns_by_conversation(*small_dfs).unionByName(
            _collect_turns_by_message(*large_dfs)
        )
    formatted_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    transcript_columns = {
        "formatted": array_join(formatted_turns, ""),
        "loss_spans": _compute_loss_spans(col("turns")),
    }
    return turns.withColumns(transcript_columns).drop("turns")


def build_root_to_leaf_paths(tree_df: DataFrame) -> DataFrame:
    """Return one row per leaf and message on its path: conv_id, leaf_id, message_id, and height above the leaf.

    Uses pointer jumping: each self-join doubles the link distance, so a path of n messages takes log n id-only joins.
    """
    parents = tree_df.select("conv_id", col("message_id").alias("parent_id"))
    links = materialize(
        tree_df.join(parents, ["conv_id", "parent_id"], "left_semi").select(
            *_MESSAGE_KEY, "parent_id"
        )
    )
    leaves = tree_df.join(
        links.select("conv_id", "parent_id").distinct().toDF(*_MESSAGE_KEY),
        _MESSAGE_KEY,
        "left_anti",
    )

    jump_tables, link_count = [], links.count()
    while link_count:
        jump_tables.append(links)
        next_links = links.toDF("conv_id", "parent_id", "further")
        two_hop_links = links.join(next_links, ["conv_id", "parent_id"])
        links = materialize(
            two_hop_links.select(*_MESSAGE_KEY, col("further").alias("parent_id"))
        )
        previous_count = link_count
        link_count = links.count()
        if link_count == previous_count:
            # The remaining links all lead into a cycle, so drop the leaves that can never reach a root.
            leaves = leaves.join(links, _MESSAGE_KEY, "left_anti")
            break

    # Apply the longest jumps first: the row count doubles at each join, so the total cost is twice the last join's.
    paths = leaves.select(
        *_MESSAGE_KEY,
        col("message_id").alias("leaf_id"),
        lit(0).cast("long").alias("height"),
    )
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("parent_id").alias("message_id"),
            (col("height") + 2**power).alias("height"),
        )
        self_and_ancestor = inline(array(struct("message_id", "height"), ancestor))
        paths = (
            paths.join(jump_table, _MESSAGE_KEY, "left")
            .select(*_BRANCH_KEY, self_and_ancestor)
            .filter(isnotnull("message_id"))
        )
    return paths.select(*_BRANCH_KEY, "message_id", "height")


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript into an array of (role, text) structs, one per turn."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = split(left(raw_turn, length(raw_turn) - len(TURN_END)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(
        F.filter(
            split(formatted, rf"\Q{TURN_START}\E"), lambda raw_turn: raw_turn != ""
        ),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of a transcript's loss spans, concatenated without a separator."""

    def extract_spans(code_points: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: _unescape(between(code_points, span["start"], span["end"])),
        )

    return array_join(let(to_code_points(formatted), extract_spans), "")


def _select_best_branches(tree_df: DataFrame, branches: int | None) -> DataFrame:
    """Return the top branches with their rank, score and `path`, the message ids from root to leaf."""
    path_ids = sort_array(collect_list(struct("height", "message_id")), asc=False)[
        "message_id"
    ]
    path_messages = build_root_to_leaf_paths(tree_df).join(tree_df, _MESSAGE_KEY)
    paths = path_messages.groupBy(*_BRANCH_KEY).agg(
        avg("score").alias("score"), path_ids.alias("path")
    )
    rank_order = [desc_nulls_last("score"), size("path").desc(), "leaf_id"]
    if branches is None:
        paths = with_rank(paths, "branch_rank", rank_order, within=["conv_id"])
    else:
        rank = row_number().over(Window.partitionBy("conv_id").orderBy(*rank_order))
        paths = paths.withColumn("branch_rank", rank).filter(
            col("branch_rank") <= branches
        )
    return paths.withColumn("score", col("score").cast("double")).select(
        *_RANKED_BRANCH_COLUMNS, "path"
    )


def _collect_turns_by_conversation(
    branches_df: DataFrame, message_turns_df: DataFrame
) -> DataFrame:
    """Look up each branch's `turns` in one aggregated row per conversation, so the texts are shuffled only once."""
    conversations_df = message_turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(struct("message_id", "turn"))).alias("said")
    )

    def lookup_path_turns(ids: Column) -> Column:
        return transform(
            "path",
            lambda message_id: get(
                "said", (array_position(ids, message_id) - 1).cast("int")
            )["turn"],
        )

    turns = let(col("said.message_id"), lookup_path_turns)
    return conversations_df.join(branches_df, "conv_id").select(
        *_RANKED_BRANCH_COLUMNS, turns.alias("turns")
    )


def _collect_turns_by_message(
    branches_df: DataFrame, message_turns_df: DataFrame
) -> DataFrame:
    """Collect each branch's `turns` with a per-message join, which keeps large conversations spread across tasks."""
    deduplicated_df = message_turns_df.groupBy(*_MESSAGE_KEY).agg(
        F.min("turn").alias("turn")
    )
    path_turns_df = branches_df.select(
        *_RANKED_BRANCH_COLUMNS, posexplode("path").alias("position", "message_id")
    ).join(deduplicated_df, _MESSAGE_KEY)
    ordered_turns = sort_array(collect_list(struct("position", "turn")))["turn"]
    return path_turns_df.groupBy(*_RANKED_BRANCH_COLUMNS).agg(
        ordered_turns.alias("turns")
    )


def _unescape(body: Column) -> Column:
    return regexp_replace(body, r"<\\(\\*+)\|", "<$1|")


def _compute_loss_spans(turns: Column) -> Column:
    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + length(turn["head"])
            end = offsets[index + 1] - len(TURN_END)
            return when(turn["learnt"], struct(start.alias("start"), end.alias("end")))

        return F.filter(transform(turns, build_span), lambda span: span.isNotNull())

    lengths = transform(
        turns, lambda turn: length(turn["head"]) + length(turn["body"]) + len(TURN_END)
    )
    return let(prefix_scan(lengths, operator.add), build_spans)
