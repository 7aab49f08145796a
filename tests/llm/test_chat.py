"""Round-trip tests for prefix-target expansion. All chat turns are synthetic."""

import hashlib
from itertools import groupby, product

from pyspark.sql.functions import spark_partition_id

from hubbub.llm import queries
from hubbub.llm.chat import expand_replies
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpus import with_conflicting_columns
from tests.query_plans import get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        (c, turn is None, turn, role or "", text or "")
        for c, turn, role, text in rows
        if c is not None
    )
    results = []
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[3:] for row in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(part.encode()).hexdigest() for part in (full_text, loss_text)
        )
        results.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return results


def collect_digests(turns_df) -> list[tuple]:
    return [row[:5] for row in collect_sorted(queries.conversation_digests(turns_df))]


def test_examples_include_prior_turns_and_limit_loss_span_to_reply(spark):
    messages = [
        ("user", "Hi 🚀"),
        ("assistant", "Hello"),
        ("assistant", "Yes?"),
        ("user", "Bye"),
    ]
    rendered = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages]
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
        + [(2, 0, "user", "Alone")],
    )
    examples_df = expand_replies(turns_df)
    actual = [
        (text, text[start:end])
        for _, _, text, start, end, _ in collect_sorted(examples_df)
    ]
    assert actual == [("".join(rendered[:2]), "Hello"), ("".join(rendered[:3]), "Yes?")]
    assert "Python" not in get_physical_plan(examples_df)
    unanswered_df = expand_replies(turns_df, keep_unanswered=True).filter("is_last")
    assert collect_sorted(
        unanswered_df.selectExpr("conv_id", "n_turns", "loss_end - loss_start")
    ) == [(1, 4, 0), (2, 1, 0)]


def test_escapes_special_tokens_in_text_and_role(spark):
    texts = [
        "".join(parts)
        for parts in product(
            ["<", "|", "\\", "\n", "$1", "<|im_end|>", "<|im_start|>"], repeat=3
        )
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows)
    assert {
        text.count("<|")
        for (text,) in collect_sorted(expand_replies(turns_df).select("text"))
    } == {4}
    assert collect_digests(turns_df) == compute_expected_digests(rows)


def test_expands_long_conversation_across_partitions(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(2000)
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows)
    assert expand_replies(turns_df).select(spark_partition_id()).distinct().count() > 4
    assert collect_digests(turns_df) == compute_expected_digests(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, None, "who"),
        (1, None, "assistant", "last"),
        (1, 1, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    rows += [(2, 0, "user", "tie"), *[(2, 0, "assistant", "twice")] * 2]
    rows += [(3, 0, "assistant", "<" + "\\" * 900_000 + "|")]
    turns_df = with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    assert collect_digests(turns_df) == compute_expected_digests(rows)
    assert collect_digests(turns_df.limit(0)) == []


def test_sample_conversations_round_trip(spark, data_root):
    turns_df = queries.read_corpus_table(spark, data_root / "sf0.01", "conversations")
    assert collect_digests(turns_df) == compute_expected_digests(
        collect_sorted(turns_df)
    )
