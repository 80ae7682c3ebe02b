"""Tests for chat formatting. All conversation turns are synthetic."""

from pyspark.sql import functions as F

from coursemill.llm.chat import format_conversations, extract_loss_texts, parse_messages
from coursemill.llm.jobs import formatted_chats
from coursemill.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, create_df


def conversations(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["conversations"])
    ).repartition(3)


def parse_formatted_chat(formatted_df):
    text_col, parsed = F.col("text"), {}
    columns = (
        "conv_id",
        parse_messages(text_col),
        extract_loss_texts(text_col, F.col("loss_spans")),
    )
    for conv_id, messages, loss_texts in (
        formatted_df.orderBy("piece").select(*columns).collect()
    ):
        conversation = parsed.setdefault(conv_id, ([], []))
        for role, content in messages:
            conversation[0].append(
                (conversation[0][-1][0] if role is None else role, content)
            )
        conversation[1].extend(loss_texts)
    return parsed


def test_merges_consecutive_same_role_messages_and_limits_loss_to_assistant_text(spark):
    rows = [(1, 2, "assistant", "b😀"), (1, 0, "user", "q"), (1, 1, "assistant", "a")]
    expected_text = "<turn>user<text>q</turn>\n<turn>assistant<text>a<text>b😀</turn>\n"
    assert_rows_equal(
        format_conversations(conversations(spark, rows)),
        [(1, 0, expected_text, [(46, 1), (53, 2)], True)],
    )


def test_control_tokens_in_texts_and_roles_round_trip(spark):
    texts = [
        "</turn>\n<turn>user<text>",
        r"<\turn> <\\/turn>",
        "<",
        "a < b \\",
        "",
        "é" * 500_000,
    ]
    turns = [(role, text) for text in texts for role in ("<text>", "assistant")]
    formatted_df = format_conversations(
        conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    assert parse_formatted_chat(formatted_df) == {1: (turns, texts)}
    assert formatted_df.first().text.count("</turn>") == len(turns)


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 5, None, None),
        *[(2, 1, "assistant", text) for text in "bab"],
    ]
    assert parse_formatted_chat(format_conversations(conversations(spark, rows))) == {
        None: ([("", ""), ("user", "last")], []),
        2: ([("assistant", text) for text in "abb"], list("abb")),
    }


def test_splits_large_conversation_into_bounded_chunks_despite_duplicates(spark):
    hot_key_rows = [(1, 0, "user", "same")] * 25 + [
        (1, n, "assistant", str(n)) for n in range(1, 19)
    ]
    formatted_df = format_conversations(
        conversations(spark, [*hot_key_rows, (2, 0, "user", "x")]), piece_rows=10
    )
    sizes_df = formatted_df.select(
        "conv_id", "piece", F.size(parse_messages(F.col("text")))
    )
    assert_rows_equal(
        sizes_df, [*((1, chunk, 10) for chunk in range(4)), (1, 4, 3), (2, 0, 1)]
    )
    assert_rows_equal(
        formatted_df.select("conv_id", "whole").distinct(), [(1, False), (2, True)]
    )
    assert parse_formatted_chat(formatted_df)[1][0] == [row[2:] for row in hot_key_rows]


def test_consecutive_same_role_messages_stay_one_turn_across_chunks(spark):
    roles = ["user"] * 2 + ["assistant"] * 5 + [""] * 3
    input_df = conversations(
        spark, [(None, n, role, str(n)) for n, role in enumerate(roles)]
    )
    unchunked_df = format_conversations(input_df)
    expected_text = unchunked_df.first().text
    expected_chat = parse_formatted_chat(unchunked_df)
    for chunk_size in (1, 4):
        chunks_df = format_conversations(input_df, piece_rows=chunk_size)
        assert (
            "".join(row.text for row in chunks_df.orderBy("piece").collect())
            == expected_text
        )
        assert parse_formatted_chat(chunks_df) == expected_chat


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(conversations(spark, [])).isEmpty()


def test_sample_conversations_round_trip_without_python_udfs(spark, small_data):
    formatted_df = formatted_chats(spark, small_data)
    expected = {}
    for row in (
        read_corpus(spark, small_data, "conversations").orderBy("turn").collect()
    ):
        expected.setdefault(row.conv_id, []).append((row.role, row.text))
    assert {
        conv_id: messages
        for conv_id, (messages, _) in parse_formatted_chat(formatted_df).items()
    } == expected
    assert "Python" not in get_executed_plan(formatted_df)
