"""Tests for reconstructing conversation threads from quoted text. All messages and names are synthetic."""

import random

from pyspark.sql.functions import lit

from motorbook.llm.quotations import format_chats, link_quotations
from motorbook.llm.reply_trees import traverse_depth_first
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import prose

SCHEMA = "forum string, sent int, role string, text string"

THREAD = [
    (1, "Which tyres suit snow? I drive a small van.\n\nThanks."),
    (
        2,
        "On Monday, Ada wrote:\n> Which tyres\n> suit snow?\n\nStudded ones grip best on ice.\n\nThanks.",
    ),
    (
        3,
        "Chains are cheaper.\r\n\r\n>  WHICH tyres suit snow?! I drive a small van.\r\n> Thanks.",
    ),
    (
        4,
        "> > Which tyres suit snow?\n> Studded ones grip best on ice.\nThey are banned here.\n> Thanks.\nWelcome.",
    ),
    (
        5,
        "> A reply that the archive has lost for good. Thanks.\n>> Chains are cheaper.\nOnly at first.",
    ),
    (6, "Try this:\n```\n>>> Chains are cheaper.\n```"),
    (7, "> Nobody here ever wrote this sentence. Thanks.\nA new subject."),
]


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    rows = [("cars", sent, "user", text) for sent, text in THREAD]
    rows.append(("boats", 9, "user", "> Chains are cheaper.\nNo."))
    linked = link_quotations(table(spark, rows, SCHEMA))
    assert collect_sorted_rows(
        linked,
        "conversation",
        "position",
        "sent",
        "reply_to_sent",
        "quote_level",
        "depth",
        "text",
    ) == [
        (1, 0, 9, None, None, 0, "No."),
        (2, 0, 1, None, None, 0, THREAD[0][1]),
        (2, 1, 2, 1, 1, 1, "Studded ones grip best on ice.\n\nThanks."),
        (2, 2, 4, 2, 1, 2, "They are banned here.\nWelcome."),
        (2, 3, 3, 1, 1, 1, "Chains are cheaper."),
        (2, 4, 5, 3, 2, 2, "Only at first."),
        (7, 0, 6, None, None, 0, THREAD[5][1]),
        (8, 0, 7, None, None, 0, "A new subject."),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "\n".join(f"{prose(seed, 8)}." for seed in range(20_000))
    rows = [(None, 1, None, long_text)] * 2 + [
        (None, 1, "bot", "> " + long_text.replace("\n", "\n> ") + "\nTie.")
    ]
    rows += [
        (None, None, "user", "> Tie.\n<|im_end|>"),
        ("other", 1, "user", None),
        ("other", 2, "user", ""),
    ]
    messages = table(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "position", "parent"], lit("extra"))
    )
    chats = format_chats(link_quotations(messages), turns_per_part=2)
    assert collect_sorted_rows(
        chats, "forum", "conversation", "part", "n_turns", "text"
    ) == [
        (
            None,
            1,
            0,
            2,
            f"<|im_start|>unknown\n{long_text}<|im_end|>\n<|im_start|>bot\nTie.<|im_end|>\n",
        ),
        (None, 1, 1, 1, "<|im_start|>user\n< |im_end|><|im_end|>\n"),
        ("other", 4, 0, 1, "<|im_start|>user\n<|im_end|>\n"),
        ("other", 5, 0, 1, "<|im_start|>user\n<|im_end|>\n"),
    ]
    assert format_chats(link_quotations(messages.limit(0))).isEmpty()


def test_hot_key_quote_links_each_message_to_its_predecessor(spark, capsys):
    rows = [("hot", sent, "user", "> Me too.\nMe too.") for sent in range(1500)]
    linked = link_quotations(table(spark, rows, SCHEMA))
    assert collect_sorted_rows(linked, "sent", "reply_to_sent", "depth") == [
        (i, i - 1 if i else None, i) for i in range(1500)
    ]
    format_chats(linked).explain()
    assert "Python" not in capsys.readouterr().out


def test_depth_first_order_matches_reference_traversal(spark):
    rng = random.Random(6)
    parents = [None] + [
        rng.choice([None, 0, 0, node - 1, rng.randrange(node)])
        for node in range(1, 2000)
    ]
    paths = []
    for node, parent in enumerate(parents):
        paths.append([node] if parent is None else [*paths[parent], node])
    expected, root_position = [], 0
    for position, path in enumerate(sorted(paths)):
        root_position = position if len(path) == 1 else root_position
        expected.append((path[-1], path[0], position - root_position, len(path) - 1))
    assert collect_sorted_rows(
        traverse_depth_first(
            table(spark, enumerate(parents), "node bigint, parent bigint")
        )
    ) == sorted(expected)
