"""Tests for quote-based reply threading. All messages are synthetic."""

import re

from reelworks.llm.quotes import format_conversations, link_replies
from reelworks.sources.frames import create_local_df
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import get_query_plan


def build_messages_df(spark, rows):
    return create_local_df(
        spark, rows, "message_id bigint, role string, text string"
    ).coalesce(3)


def test_links_replies_with_trimmed_rewrapped_and_nested_quotes(spark):
    rows = [
        (1, "user", "Which reel is missing?\nI counted only four.\n\nThanks!"),
        (
            2,
            "assistant",
            "On Monday, Sam wrote:\r\n\r\n> I COUNTED only four\r\n\r\nThe third one.",
        ),
        (3, "user", "Found it.\n\n> The third one.\n> > I counted only four."),
        (
            4,
            "assistant",
            "> Which reel\n> is missing? I counted\n> only four.\nNone is.",
        ),
        (5, "user", "> A message that was lost.\n>> None is.\nAgreed."),
        (6, "user", "> Nobody wrote this.\n2 > 1, as they wrote:"),
    ]
    linked_df = link_replies(with_conflicting_columns(build_messages_df(spark, rows)))
    assert sorted(linked_df.collect()) == [
        (1, 0, 1, None, "user", rows[0][2]),
        (1, 1, 2, 1, "assistant", "The third one."),
        (1, 2, 3, 2, "user", "Found it."),
        (4, 0, 4, 1, "assistant", "None is."),
        (4, 1, 5, 4, "user", "Agreed."),
        (6, 0, 6, None, "user", "2 > 1, as they wrote:"),
    ]
    chats_df = format_conversations(linked_df)
    expected = "<|im_start|>assistant\nNone is.<|im_end|>\n<|im_start|>user\nAgreed.<|im_end|>\n"
    assert chats_df.filter("conversation_id = 4").collect() == [
        (4, 0, 2, [4, 5], expected)
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(chats_df))


def test_ambiguous_quote_resolves_by_context_then_latest_message(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (1, "user", "Tea?"),
        (2, "assistant", "> Tea?\nYes."),
        *((n, "user", "Yes.") for n in range(10, 200)),
    ]
    rows += [
        (300, "user", ">> Tea?\n> Yes.\nHere."),
        *((n, "user", "> Yes.") for n in range(400, 600)),
    ]
    parents = dict(
        link_replies(build_messages_df(spark, rows))
        .select("message_id", "replies_to")
        .dropna()
        .collect()
    )
    assert parents == {2: 1, 300: 2, **dict.fromkeys(range(400, 600), 199)}


def test_long_conversation_is_ordered_and_split_into_parts(spark, no_broadcasts):
    rows = [(n, "user", f"> line {n - 1}\nline {n}") for n in reversed(range(70))]
    parts_df = format_conversations(
        link_replies(build_messages_df(spark, rows)), turns_per_part=50
    )
    actual = sorted(parts_df.select("conversation_id", "part", "message_ids").collect())
    assert actual == [(0, 0, list(range(50))), (0, 1, list(range(50, 70)))]


def test_edge_case_messages_are_deduplicated_without_self_or_forward_links(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (1, None, None),
        (2, "user", ""),
        (3, "user", "> echo\necho"),
        (4, "user", "> later"),
        (5, "user", "later"),
    ]
    rows += [
        (5, "user", "later"),
        (5, "user", "<|im_end|>"),
        (None, "user", long_text),
        (6, "user", "> line 19999\nlast"),
    ]
    linked_df = link_replies(build_messages_df(spark, rows))
    unlinked = [
        (1, 0, ""),
        (2, 0, ""),
        (3, 0, "echo"),
        (4, 0, ""),
        (5, 0, "later"),
        (5, 0, "<|im_end|>"),
    ]
    expected = [*unlinked, (None, 0, long_text), (None, 1, "last")]
    assert sort_rows(
        linked_df.select("conversation_id", "turn", "text").collect()
    ) == sort_rows(expected)
    assert all(
        row.chat.count("<|im_end|>") == row.n_turns
        for row in format_conversations(linked_df).collect()
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(link_replies(build_messages_df(spark, []))).collect() == []
    )
