"""Convert conversations to training examples by prefix-target expansion, using only Spark SQL.

Turns use the ChatML format: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Within the text, ``<|`` is escaped as ``<\\|``, and already escaped sequences get one more backslash.
This prevents special token injection, is reversible, and leaves ordinary text unchanged. Roles are URL-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    explode,
    inline,
    instr,
    isnotnull,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from hubbub.functions.columns import integer_divide
from hubbub.llm.documents import text_or_empty
from hubbub.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_EXAMPLES_PER_SLICE = 16


def expand_replies(
    turns: DataFrame, trainable_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply: ``conv_id, n_turns, text, loss_start, loss_end, is_last``.

    ``turns`` has ``conv_id, turn, role, text``. An example's ``text`` contains the reply and the
    ``n_turns - 1`` preceding turns. The loss mask covers only the reply body: the zero-based code
    point range ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation that does not
    end with a reply also yields its full text with an empty loss mask. ``is_last`` marks examples
    that contain all turns.

    Output size is quadratic in conversation length, so a long conversation is expanded across many
    tasks, each receiving only the transcript prefix needed for its longest example.

    A null text or role is treated as empty, and a null ``turn`` sorts last. Ties on ``turn`` are broken
    by role, then text, and duplicate rows are kept. Rows with a null ``conv_id`` are dropped. Texts are
    never truncated, extra columns are ignored, and empty input produces empty output.
    """
    formatted_turns = _format_turns_with_offsets(turns)
    is_reply = col("role") == trainable_role
    body_end = col("end") - len(TURN_END)
    loss_start = when(is_reply, body_end - col("body_chars")).otherwise(body_end)
    target = struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        body_end.alias("loss_end"),
        "is_last",
    )
    conversations = formatted_turns.groupBy("conv_id").agg(
        concat_ordered("n_turns", col("written")).alias("transcript"),
        sort_array(
            collect_list(when(is_reply | (col("is_last") & keep_unanswered), target))
        ).alias("targets"),
    )

    last_slice = integer_divide(size("targets") - 1, lit(_EXAMPLES_PER_SLICE)).cast(
        "int"
    )
    slices = conversations.withColumn("slice", explode(sequence(lit(0), last_slice)))
    slice_targets = F.slice(
        "targets", col("slice") * _EXAMPLES_PER_SLICE + 1, _EXAMPLES_PER_SLICE
    )
    num_partitions = get_shuffle_partitions(turns.sparkSession)
    prefix = left("transcript", array_max(slice_targets["end"]).cast("int"))
    partitioned = slices.withColumns(
        {"targets": slice_targets, "transcript": prefix}
    ).repartition(num_partitions, "conv_id", "slice")
    examples = partitioned.select("conv_id", "transcript", inline("targets"))
    text = left("transcript", col("end").cast("int")).alias("text")
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "is_last"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted transcript into an array of the original ``(role, text)`` turns."""

    def parse_turn(formatted: Column) -> Column:
        line_end = instr(formatted, "\n")
        body = substring(
            formatted, line_end + 1, length(formatted) - line_end - len(TURN_END)
        )
        return struct(
            url_decode(left(formatted, line_end - 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), parse_turn)


def trainable_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    return unescape(
        substring(
            text, (loss_start + 1).cast("int"), (loss_end - loss_start).cast("int")
        )
    )


def escape(text: Column) -> Column:
    """Escape ``<|`` so the text cannot contain a special token."""
    return when(
        text.contains("|"), regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def concat_ordered(order_by: str, text: Column) -> Column:
    """Return an aggregate expression that concatenates a group's texts, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("part"))))["part"], ""
    )


def _format_turns_with_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's formatted text (``written``), row number and ``end`` offset within its conversation."""
    cleaned = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    escaped = cleaned.withColumn("body", escape(col("text")))
    formatted = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "body"
    )
    with_offsets = escaped.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("long"),
            "end": F.sum(length(formatted)).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_last": lead("role").over(turn_window).isNull(),
        }
    )
    return with_offsets.withColumns(
        {"written": formatted, "body_chars": length("body")}
    )
