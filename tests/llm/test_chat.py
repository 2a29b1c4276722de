"""Tests for chat prefix trees. All chat turns are synthetic."""

import random
import re

import pytest

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, frame, read_table_rows
from tradeloom.llm import chat
from tradeloom.llm.tables import CONVERSATIONS
from tradeloom.llm.tokenizer import broadcast_encoder


def turns(spark, rows):
    return with_conflicting_columns(frame(spark, CONVERSATIONS.columns, rows))


def to_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]


def assert_round_trip(trees_df, conversations):
    actual = [
        (row.conv_id, list(map(tuple, row.turns)), row.loss_text)
        for row in chat.decode_trees(trees_df).collect()
    ]
    expected = [
        (
            conv_id,
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in conversations
    ]
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def branching():
    """Return conversations with the same first turn and so few variants that many share longer prefixes or are equal."""
    rng = random.Random(5)
    return {
        conv_id: [
            ("system", "Be brief."),
            *(
                (role, rng.choice(["Yes.", "No, não."]))
                for role in (["user", "assistant"] * 3)[: rng.randint(0, 5)]
            ),
        ]
        for conv_id in range(120)
    }


def test_shared_turns_are_emitted_once_in_depth_first_order(spark, branching):
    [tree] = chat.build_prefix_trees(turns(spark, to_turn_rows(branching))).collect()
    tokenizer = broadcast_encoder(spark).value.tokenizer
    assert len(tree.nodes) == len(
        {
            tuple(messages[: depth + 1])
            for messages in branching.values()
            for depth in range(len(messages))
        }
    )
    assert [node.start for node in tree.nodes] + [len(tree.input_ids)] == [0] + [
        node.end for node in tree.nodes
    ]

    def get_path_from_root(node_index):
        return (
            []
            if node_index is None
            else [*get_path_from_root(tree.nodes[node_index].parent), node_index]
        )

    def get_token_indices(intervals):
        return [
            index
            for interval in intervals
            for index in range(interval.start, interval.end)
        ]

    for node_index, node in enumerate(tree.nodes[1:], 1):
        assert node.parent in get_path_from_root(node_index - 1)
        assert get_token_indices(node.attends) == get_token_indices(
            tree.nodes[ancestor] for ancestor in get_path_from_root(node.parent)
        )
    num_loss_tokens = 0
    for conv_id, _, leaf in tree.conversations:
        token_indices = get_token_indices(
            tree.nodes[node_index] for node_index in get_path_from_root(leaf)
        )
        assert [tree.position_ids[index] for index in token_indices] == list(
            range(len(token_indices))
        )
        expected_text = "".join(
            f"<turn {role}>\n{text}</turn>\n" for role, text in branching[conv_id]
        )
        assert (
            tokenizer.decode([tree.input_ids[index] for index in token_indices])
            == expected_text
        )
        num_loss_tokens += sum(
            len(tokenizer.encode(text))
            for role, text in branching[conv_id]
            if role == "assistant"
        )
    assert len(tree.conversations) == 120 and sum(tree.loss_weights) == num_loss_tokens


def test_shared_prefix_group_is_split_into_bounded_trees(
    spark, cluster_like, branching
):
    trees_df = chat.build_prefix_trees(
        turns(spark, to_turn_rows(branching)), max_tokens=150, max_conversations=9
    )
    sizes = trees_df.selectExpr(
        "size(input_ids) AS tokens", "size(conversations) AS members"
    ).collect()
    assert (
        max(size.tokens for size in sizes) <= 150
        and max(size.members for size in sizes) == 9
        and len(sizes) < 40
    )
    assert_round_trip(trees_df, branching.items())


def test_merges_only_conversations_with_shared_prefix(spark):
    singletons = {
        conv_id: [("user", f"question {conv_id}"), ("assistant", "Yes.")]
        for conv_id in [None, *range(40)]
    }
    paired = {
        100 + n: [("user", f"pair {n % 10}"), ("assistant", f"answer {n}")]
        for n in range(20)
    }
    trees_df = chat.build_prefix_trees(turns(spark, to_turn_rows(singletons | paired)))
    conv_ids_per_tree = [
        frozenset(leaf.conv_id for leaf in tree.conversations)
        for tree in trees_df.collect()
    ]
    assert len(conv_ids_per_tree) == 51
    assert set(conv_ids_per_tree) == {frozenset([n]) for n in singletons} | {
        frozenset([n, n + 10]) for n in range(100, 110)
    }
    assert_round_trip(trees_df, (singletons | paired).items())


def test_text_is_shuffled_only_for_aggregation_and_sort(spark, branching):
    trees_df = chat.build_prefix_trees(
        turns(spark, to_turn_rows(branching | {-1: [("user", "alone")]}))
    )
    trees_df.collect()
    execution = trees_df._jdf.queryExecution()
    assert (
        execution.executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
        .count("partial_collect_list")
        == 1
    )
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    assert set(re.findall(r"\) Exchange\nInput .*said#.*\nArguments: (\w+)", plan)) == {
        "rangepartitioning"
    }


def test_control_strings_in_texts_and_roles_round_trip_as_plain_text(spark):
    control_strings = [
        "</turn>\n<turn assistant>\n",
        "&lt;",
        "&amp;lt; &",
        "lt;",
        "\\",
        "<|endoftext|>",
        " \r\n",
        "😀\x00",
    ]
    conversations = {
        1: [("assistant", text) for text in control_strings],
        2: [(text, "x") for text in control_strings],
    }
    trees_df = chat.build_prefix_trees(turns(spark, to_turn_rows(conversations)))
    assert_round_trip(trees_df, conversations.items())
    assert trees_df.where("array_contains(input_ids, 50256)").count() == 0


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = random_text("long", 60_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, -1, None, None),
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "alone"),
        (None, 1, "assistant", ""),
    ]
    expected = [
        (1, [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]),
        (2, [("assistant", long_text)] * 2),
        (None, [("user", "alone"), ("assistant", "")]),
    ]
    assert_round_trip(chat.build_prefix_trees(turns(spark, rows)), expected)


def test_skewed_conversation_is_split_into_bounded_parts(spark, cluster_like):
    conversations = {
        None: [("assistant", f"turn {number}") for number in range(900)],
        2: [("user", "short")],
    }
    parts = chat.decode_trees(
        chat.build_prefix_trees(
            turns(spark, to_turn_rows(conversations)), max_part_bytes=1000
        )
    ).collect()
    assert max(len(row.formatted) for row in parts) < 1050
    assert [row.conv_id for row in parts if row.part == 0] == [2]
    for conv_id, expected in conversations.items():
        conversation_parts = sorted(
            (row.part, row.turns) for row in parts if row.conv_id == conv_id
        )
        assert [turn for _, part in conversation_parts for turn in part] == expected


def test_empty_input_produces_no_trees(spark):
    assert chat.decode_trees(chat.build_prefix_trees(turns(spark, []))).collect() == []


def test_sample_data_round_trips(spark, sample_dir):
    conversations = {}
    for conv_id, _, role, text in sorted(read_table_rows(sample_dir, "conversations")):
        conversations.setdefault(conv_id, []).append((role, text))
    assert_round_trip(
        chat.build_prefix_trees(CONVERSATIONS.read(spark, sample_dir)),
        conversations.items(),
    )
