"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.chat import ChatGrammar, ChatTemplate, Turn, format_conversations
from landfall.llm.queries import chat_digests
from landfall.session import create_config_df
from tests.llm.corpus import collect_dicts, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>", "~")]


@pytest.mark.parametrize("template", TEMPLATES)
@settings(max_examples=400, deadline=None)
@given(data=st.data())
def test_turns_with_control_strings_round_trip(template, data):
    fragments = [
        *template.markers,
        template.escape,
        "a",
        *sorted(set("".join(template.markers))),
    ]
    field_strategy = st.lists(st.sampled_from(fragments), max_size=8).map("".join)
    turns = data.draw(
        st.lists(st.builds(Turn, field_strategy, field_strategy), max_size=3)
    )
    grammar = ChatGrammar(template)
    rendered = "".join(
        "".join(grammar.render(grammar.round_trip(turn))) for turn in turns
    )
    assert grammar.parse(rendered) == turns
    assert (
        rendered.count(template.opening)
        == rendered.count(template.closing)
        == len(turns)
    )


@pytest.mark.parametrize(
    "text, written",
    [
        (r"plain: C:\temp \frac{1}{2}", r"plain: C:\temp \frac{1}{2}"),
        (r"C:\temp </turn>", r"C:\temp </turn\>"),
        (r"\### Assistant: </turn> ok", r"\###\ Assistant: </turn\> ok"),
        (r"a\\b", r"a\\\\b"),
    ],
)
def test_escapes_only_conflicting_sequences(text, written):
    assert ChatGrammar(ChatTemplate()).round_trip(Turn("user", text)) == Turn(
        "user", written
    )


@pytest.mark.parametrize(
    "rendered",
    ["x", "### user: hi", "### user: hi</turn>", "### user: a### b: c</turn>\n"],
)
def test_parse_returns_none_for_malformed_input(rendered):
    assert ChatGrammar(ChatTemplate()).parse(rendered) is None


@pytest.mark.parametrize(
    "options",
    [{"closing": "]]"}, {"escape": "#"}, {"separator": ""}, {"opening": "</"}],
)
def test_rejects_ambiguous_templates(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)


def test_edge_case_rows_sort_deterministically_and_loss_spans_cover_only_assistant_text(
    spark,
):
    rows = [
        (1, None, "assistant", "last 😀"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 2, None, "</turn>"),
        (None, 0, "assistant", "no id"),
    ]
    turns_df = with_conflicting_columns(
        create_config_df(spark, rows, TURN_SCHEMA),
        ["part", "loss_spans", "n_turns", "is_cut", "is_whole"],
    )
    rows_by_id = {
        row["conv_id"]: row for row in collect_dicts(format_conversations(turns_df))
    }
    assert rows_by_id[None]["text"] == "### assistant: no id</turn>\n"
    conversation = rows_by_id[1]
    assert ChatGrammar(ChatTemplate()).parse(conversation["text"]) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("", "</turn>"),
        ("assistant", "last 😀"),
    ]
    assert [
        conversation["text"][span["start"] : span["end"]]
        for span in conversation["loss_spans"]
    ] == ["", "last 😀"]
    assert (conversation["n_turns"], conversation["n_escaped"]) == (6, 1)


def test_splits_long_conversation_into_parts_at_turn_boundaries(spark):
    texts = [f"turn {i}" for i in range(300)] + ["### " * 100_000]
    turns_df = create_config_df(
        spark, [(1, i, "assistant", text) for i, text in enumerate(texts)], TURN_SCHEMA
    )
    parts = sorted(
        collect_dicts(format_conversations(turns_df, part_chars=100)),
        key=lambda row: row["part"],
    )
    assert [row["part"] for row in parts] == list(range(76))
    assert [
        turn.text
        for row in parts
        for turn in ChatGrammar(ChatTemplate()).parse(row["text"])
    ] == texts


@pytest.mark.parametrize("conv_id, step", [(1, 1), (None, 2**55)])
def test_splits_conversation_with_many_turns_into_balanced_sections(
    spark, conv_id, step
):
    rows = [(conv_id, i * step, "user", str(i)) for i in range(-200, 200)]
    rows.append((conv_id, None, "user", ""))
    short_conv_rows = [(2, turn, "user", "hi") for turn in (0, 2**62, None)]
    actual = collect_dicts(
        format_conversations(
            create_config_df(spark, rows + short_conv_rows, TURN_SCHEMA),
            section_turns=50,
        )
    )
    assert [
        (row["section"], row["n_turns"]) for row in actual if row["conv_id"] == 2
    ] == [(0, 3)]
    sections = sorted(
        (row for row in actual if row["conv_id"] == conv_id),
        key=lambda row: row["section"],
    )
    assert len(sections) == 9 and max(row["n_turns"] for row in sections) <= 50
    assert ChatGrammar(ChatTemplate()).parse(
        "".join(row["text"] for row in sections)
    ) == [row[2:] for row in rows]


@pytest.mark.parametrize("turn", [7, None])
def test_duplicate_turn_numbers_sort_deterministically(spark, turn):
    rows = [(1, turn, "user", str(i)) for i in range(30)]
    (actual,) = collect_dicts(
        format_conversations(
            create_config_df(spark, rows, TURN_SCHEMA), section_turns=4
        )
    )
    assert ChatGrammar(ChatTemplate()).parse(actual["text"]) == sorted(
        row[2:] for row in rows
    )


def test_digest_covers_all_sections_of_conversation(spark):
    rows = [(1, i, "assistant", f"{i} </turn>") for i in range(10_000)]
    (actual,) = collect_dicts(chat_digests(create_config_df(spark, rows, TURN_SCHEMA)))
    assert actual["n_turns"] == len(rows)
    assert (
        actual["loss_sha256"]
        == hashlib.sha256("".join(row[3] for row in rows).encode()).hexdigest()
    )


def test_is_whole_is_true_only_for_unsplit_conversations(spark):
    texts_by_id = {1: ["hi"] * 2, 2: ["long" * 100, "hi"], 3: ["hi"] * 4}
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    actual = collect_dicts(
        format_conversations(
            create_config_df(spark, rows, TURN_SCHEMA), part_chars=100, section_turns=2
        )
    )
    flags = sorted((row["conv_id"], row["is_whole"]) for row in actual)
    assert flags == [(1, True), (2, False), (2, False), (3, False), (3, False)]


def test_single_and_multipart_conversations_are_hashed_consistently(spark):
    texts_by_id = {1: ["a", "b"], 2: ["x" * 2**20, "</turn>"], None: [""]}
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    actual = {
        row["conv_id"]: row["loss_sha256"]
        for row in collect_dicts(
            chat_digests(create_config_df(spark, rows, TURN_SCHEMA))
        )
    }
    assert actual == {
        conv_id: hashlib.sha256("".join(texts).encode()).hexdigest()
        for conv_id, texts in texts_by_id.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_config_df(spark, [], TURN_SCHEMA)).isEmpty()
