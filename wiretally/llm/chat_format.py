"""Format conversations as training text with a loss mask, and validate their turn order.

The template defines a finite-state machine whose state is the previous turn's role. Blocks of
turn numbers are processed in parallel, each starting from the final state of the previous block,
so a conversation of any length can be distributed across tasks.
"""

import hashlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lag,
    lead,
    lit,
    regexp_replace,
    row_number,
    struct,
    when,
)

from wiretally.llm.batches import Record, map_groups
from wiretally.llm.chat_template import INSTRUCT, ChatTemplate, Role, unescape
from wiretally.llm.text_columns import null_to_empty
from wiretally.operators.combining import null_safe_join


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, turns_per_block: int = 1_024
) -> DataFrame:
    """Apply the chat template to each input row of `conv_id`, `turn`, `role` and `text`.

    `position` is the zero-based turn index within the conversation. `segments` are structs of
    `text` and `loss` that concatenate, in order, to the formatted conversation. `allowed` is true
    if the role transition is valid, and `unfinished` flags a last turn in a non-accepting state.

    No turn is dropped; after a violation, validation resumes from the offending role. A null role
    or text is treated as empty, null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are separate turns, null ids form one conversation, and other columns are
    ignored. Text is never truncated, and empty input yields no rows.
    """
    role, state = col("role"), col("state")

    def map_role(
        role_col: Column, value_fn: Callable[[Role], Column], otherwise: Column
    ) -> Column:
        for role_name, role_spec in template.roles.items():
            otherwise = when(role_col == role_name, value_fn(role_spec)).otherwise(
                otherwise
            )
        return otherwise

    def escape_markers(column: str) -> Column:
        return regexp_replace(column, template.escape_pattern, r"$0\\")

    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    false_col, fallback = lit(False), template.other
    fallback_opening = concat(
        lit(fallback.opening), escape_markers("role"), lit(fallback.closing)
    )
    opening = map_role(role, lambda r: lit(r.opening), fallback_opening)
    closing = map_role(role, lambda r: lit(r.closing), lit(fallback.closing))
    segments = array(
        build_segment(
            concat_ws("", when(state.isNull(), template.beginning), opening), false_col
        ),
        build_segment(
            escape_markers("text"),
            map_role(role, lambda r: lit(r.loss_on_text), false_col),
        ),
        build_segment(
            closing, map_role(role, lambda r: lit(r.loss_on_closing), false_col)
        ),
    )
    is_valid_start = state.isNull() & role.isin(*template.first)
    return _with_states(turns, turns_per_block).select(
        "conv_id",
        "position",
        "role",
        segments.alias("segments"),
        map_role(state, lambda r: role.isin(*r.followed_by), is_valid_start).alias(
            "allowed"
        ),
        (col("is_last") & ~map_role(role, lambda r: lit(r.may_end), false_col)).alias(
            "unfinished"
        ),
    )


def audit_conversations(
    formatted_turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of `format_turns` and return one row of digests per conversation.

    `turns_sha256` hashes the role and text of every parsed turn, each followed by a newline, and
    `loss_sha256` hashes the unescaped text included in the loss. They match the input's digests if
    nothing was lost or leaked. `first_violation` is the position of the first out-of-order turn.
    Hashing is sequential, so turns are streamed one at a time.
    """

    def audit_conversation(rows: Iterator[Record]) -> Iterator[Record]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        stats = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for row in rows:
            formatted_text = "".join(segment["text"] for segment in row["segments"])
            loss_text = "".join(
                unescape(s["text"]) for s in row["segments"] if s["loss"]
            )
            for role, text in template.parse(formatted_text):
                turns_hash.update(f"{role}\n{text}\n".encode())
                stats["n_turns"] += 1
            loss_hash.update(loss_text.encode())
            stats["loss_chars"] += len(loss_text)
            stats["formatted_chars"] += len(formatted_text)
            if not row["allowed"]:
                stats.setdefault("first_violation", row["position"])
        yield stats | {
            "conv_id": row["conv_id"],
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            "valid_order": "first_violation" not in stats,
            "unfinished": row["unfinished"],
        }

    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
        loss_sha256 string, formatted_chars long, valid_order boolean, first_violation long,
        unfinished boolean"""
    return map_groups(
        formatted_turns.drop("role"),
        ["conv_id"],
        audit_conversation,
        schema,
        order=["position"],
    )


def _with_states(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Add `position`, `state` (the previous role, null for the first turn) and `is_last`."""
    block_keys = ["conv_id", "block"]
    turns_with_block = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        floor(col("turn") / turns_per_block).alias("block"),
    )
    conversation_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"))
    block_states = (
        turns_with_block.groupBy(*block_keys)
        .agg(
            count("*").alias("turns"),
            F.max(struct("turn", "role"))["role"].alias("exit"),
        )
        .select(
            *block_keys,
            lag("exit").over(conversation_window).alias("entry"),
            (F.sum("turns").over(conversation_window) - col("turns")).alias(
                "turns_before"
            ),
            lead("exit").over(conversation_window).isNull().alias("is_last_block"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy("turn", "role", "text")
    return null_safe_join(
        turns_with_block, block_states, block_keys, "inner"
    ).withColumns(
        {
            "position": col("turns_before") + row_number().over(block_window) - 1,
            "state": coalesce(lag("role").over(block_window), "entry"),
            "is_last": col("is_last_block") & lead("role").over(block_window).isNull(),
        }
    )
