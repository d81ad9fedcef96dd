"""All messages in these tests are synthetic."""

from pyspark.sql import functions as F

from turnout.llm.quotations import build_conversations, split_quotes
from turnout.session import create_literal_df

THREAD = [
    "Shall we meet on Monday? Please bring the map.",
    "Ada wrote:\n> shall we  meet\n> on Monday?\n\nTuesday suits me better.",
    "Has anyone seen my coat?",
    "Ben wrote:\n> Ada wrote:\n> > Shall we meet on Monday?\n> Tuesday suits me better.\nFine.",
    "I have one.\n\n> Please bring the map.",
    "> Words that nobody said.\n>> Has anyone seen my coat?\nIt is here.",
    "> The end.\nI quote the future.",
    "The end.",
]


def collect_conversations(spark, rows: list[tuple], **options) -> list:
    messages_df = create_literal_df(
        spark, rows, "thread_id long, position long, role string, text string"
    )
    conflicting_df = messages_df.withColumns(
        {name: F.lit(0) for name in ("message", "root", "sentences")}
    )
    conversations_df = build_conversations(conflicting_df.repartition(3), **options)
    return conversations_df.orderBy("thread_id", "root_position", "part").collect()


def test_split_quotes_parses_levels_and_drops_attributions():
    unquoted_text, sentences = split_quotes(THREAD[3] + "\n  x > 1, as they wrote:")
    assert unquoted_text == "Fine.\n  x > 1, as they wrote:"
    assert sentences[:2] == [
        (2, "shall we meet on monday?"),
        (1, "tuesday suits me better."),
    ]


def test_links_replies_to_quoted_messages_within_thread(spark):
    rows = [
        (thread_id, n, f"user{n}", text)
        for thread_id in (1, 2)
        for n, text in enumerate(THREAD)
    ]
    conversations = collect_conversations(spark, rows)
    expected_trees = [
        [(0, None), (1, 0), (4, 0), (3, 1)],
        [(2, None), (5, 2)],
        [(6, None)],
        [(7, None)],
    ]
    assert [
        [turn[:2] for turn in row.turns] for row in conversations
    ] == expected_trees * 2
    assert (
        conversations[1].chat
        == "<|user2|>\nHas anyone seen my coat?\n<|user5|>\nIt is here."
    )


def test_splits_deep_and_wide_reply_tree_into_ordered_parts(spark):
    chain = [(1, n, "user", f"> Line {n - 1}.\nLine {n}.") for n in range(20)]
    replies = [(1, n, "user", f"> Line 19.\n{'Yes ' * n}") for n in range(20, 500)]
    conversations = collect_conversations(spark, chain + replies, turns_per_part=64)
    assert [(row.part, row.n_turns) for row in conversations] == list(
        enumerate([64] * 7 + [52])
    )
    turns = [(turn.position, turn.depth) for row in conversations for turn in row.turns]
    assert turns == [(n, min(n, 20)) for n in range(500)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None, None, "Hello."),
        (None, 1, "a", "> hello."),
        *[(1, 1, "a", None)] * 2,
    ]
    rows += [(2, 1, "a", ">" * 50_000), (3, 1, "a", "tie"), (3, 1, "b", "x" * 100_000)]
    conversations = collect_conversations(spark, rows)
    assert [row.n_turns for row in conversations] == [2, 1, 1, 1, 1]
    assert [row.chat for row in conversations[:3]] == [
        "<|unknown|>\nHello.\n<|a|>\n",
        *["<|a|>\n"] * 2,
    ]
    assert collect_conversations(spark, []) == []
