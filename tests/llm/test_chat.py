"""Prefix trees deduplicate shared turns and round-trip each conversation. All chats here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbgrid.llm.byte_bpe import Vocabulary
from curbgrid.llm.chat import ChatFormatter
from curbgrid.llm.chat_template import ChatTemplate
from tests.frames import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def formatter(spark):
    return ChatFormatter(spark, Vocabulary.read(special=TEMPLATE.markers), TEMPLATE)


def table(spark, chats: dict):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    return create_df(spark, rows[::-1], SCHEMA).repartition(3)


def turns_by_id(formatter, trees) -> dict:
    return {
        row.conv_id: list(map(tuple, row.turns))
        for row in formatter.read_back(trees).collect()
    }


@settings(database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*TEMPLATE.markers, *TEMPLATE.reserved, *"\\<>/s[\n"])
    ).map("".join)
)
def test_special_tokens_are_escaped_reversibly(text):
    escaped = TEMPLATE.escape(text)
    assert not any(
        token in escaped for token in (*TEMPLATE.markers, *TEMPLATE.reserved)
    )
    assert TEMPLATE.parse(f"<s>{escaped}<sep>{escaped}</s>" * 2) == [(text, text)] * 2


def test_shared_turns_are_written_once_with_positions_and_ancestors(spark, formatter):
    prefix = [("system", "Be brief."), ("user", "Name a colour.")]
    chats = {
        1: [
            *prefix,
            ("assistant", "Red."),
            ("user", "Another?"),
            ("assistant", "Blue."),
        ],
        2: [*prefix, ("assistant", "Green.")],
        3: [*prefix, ("assistant", "Red.")],
        4: [*prefix, ("assistant", "Green.")],
        5: [prefix[0], ("user", "Zebras?"), ("assistant", "Red.")],
    }
    trees = formatter.format(table(spark, chats))
    (tree,) = trees.collect()
    assert [turn.shared_by for turn in tree.turns] == [5, 4, 2, 2, 1, 1, 1, 1]
    assert [turn.start for turn in tree.turns] == [
        0,
        *(turn.end for turn in tree.turns[:-1]),
    ]
    for turn in tree.turns:
        context_indices = [
            n
            for interval in (*turn.ancestors, turn)
            for n in range(interval.start, interval.end)
        ]
        assert [tree.position_ids[n] for n in context_indices] == list(
            range(len(context_indices))
        )
    assert turns_by_id(formatter, trees) == chats
    loss_text_by_id = {
        row.conv_id: row.loss_text for row in formatter.read_back(trees).collect()
    }
    assert loss_text_by_id == {
        1: "Red.Blue.",
        2: "Green.",
        3: "Red.",
        4: "Green.",
        5: "Red.",
    }


def test_skewed_prefix_and_duplicate_chats_are_split_into_bounded_trees(
    spark, formatter
):
    chats = {
        n: [("system", "Be kind."), ("user", random_text(n % 150 * (n < 300), 12))]
        for n in range(450)
    }
    trees = formatter.format(table(spark, chats), tree_bytes=2000)
    conversation_counts = [len(tree.conversations) for tree in trees.collect()]
    assert max(conversation_counts) < 60 and len(conversation_counts) < 60
    assert turns_by_id(formatter, trees) == chats


def test_round_trip_handles_nulls_duplicates_and_edge_case_texts(spark, formatter):
    long_text = random_text("long", 50_000)
    rows = [
        (1, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "first"),
    ]
    rows += [(None, 0, "</s>", "no id")]
    trees = formatter.format(
        create_df(spark, rows, SCHEMA).selectExpr("*", "1 AS tree_id", "2 AS members")
    )
    actual = {row.conv_id: row for row in formatter.read_back(trees).collect()}
    assert actual[1].loss_text == "".join(filter(None, EDGE_CASE_TEXTS)) + long_text
    assert [turn.text for turn in actual[1].turns] == [
        text or "" for text in (*EDGE_CASE_TEXTS, long_text)
    ]
    assert list(map(tuple, actual[2].turns)) == [
        ("", "first"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert actual[None].formatted == r"<s><\/s><sep>no id</s>"


def test_empty_input_produces_no_trees(spark, formatter):
    assert (
        formatter.read_back(formatter.format(create_df(spark, [], SCHEMA))).collect()
        == []
    )
