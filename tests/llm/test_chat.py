"""All chat turns here are made up for the tests."""

import os
import random
from itertools import groupby

import pytest
from sentencepiece import SentencePieceProcessor

from clipmood.llm.chat_template import escape, marks, parse_turns, unescape
from clipmood.llm.chat_windows import DEFAULT_TOKENIZER, WindowPolicy, format_chats
from tests.llm.corpora import generate_text

SCHEMA = "conv_id long, turn long, role string, text string, segment string"
POLICY = WindowPolicy(budget=200, history_turns=2, history_share=0.5, segment_turns=16)


def windows_by_conversation(spark, rows) -> dict:
    turns_df = spark.createDataFrame([(*row, "ignored") for row in rows], SCHEMA)
    windows = (
        format_chats(turns_df, POLICY).orderBy("conv_id", "segment", "window").collect()
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(windows, lambda row: row.conv_id)
    }


def get_new_turns(windows) -> list:
    return [
        turn
        for window in windows
        for turn in parse_turns(window.text)[window.n_repeated :]
    ]


def test_template_round_trips_arbitrary_roles_and_text():
    rng = random.Random(1)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "ROLE]",
        "TEXT]",
        "</s>",
        "[/INST]",
        "\n",
        "user",
    ]
    for _ in range(3000):
        role, text = (
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2)
        )
        prefix, suffix = marks(role)
        assert (
            parse_turns(f"<s>{prefix}{escape(text)}{suffix}" * 2) == [(role, text)] * 2
        )
    assert escape(r"a[1] < b \n") == r"a[1] < b \n"


def test_windows_fit_budget_keep_system_turn_and_apply_loss_once_per_reply(spark):
    turns = [("system", "Be brief.")]
    turns += [
        (("user", "assistant")[n % 2], generate_text(n, 2 + n % 9)) for n in range(70)
    ]
    windows = windows_by_conversation(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    )[1]
    assert get_new_turns(windows) == turns

    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    turn_offset, targets, target_ids = 0, [], []
    for window in windows:
        context = parse_turns(window.text)[: window.n_repeated]
        if turn_offset:
            assert 2 <= len(context) <= 3
            assert context == [
                turns[0],
                *turns[turn_offset - len(context) + 1 : turn_offset],
            ]
        assert window.n_tokens == len(window.token_ids) <= POLICY.budget
        targets += [
            unescape(window.text[start:end]) for start, end in window.loss_spans
        ]
        target_ids += [
            token_id
            for token_id, has_loss in zip(window.token_ids, window.loss_mask)
            if has_loss
        ]
        turn_offset += window.n_turns
    replies = [text for role, text in turns if role == "assistant"]
    assert targets == replies
    assert target_ids == [
        token_id for text in replies for token_id in tokenizer.encode(text)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "tool", "b"),
        (1, 1, "tool", "a"),
    ]
    rows += [
        (1, 1, "tool", "a"),
        (1, -4, "user", ""),
        (None, 0, "user", "x"),
        (2, 0, "user", long_text),
    ]
    actual = windows_by_conversation(spark, [*rows, (2, 1, "assistant", "</s>")])
    tool_turns = [("tool", "a"), ("tool", "a"), ("tool", "b")]
    assert get_new_turns(actual[1]) == [
        ("user", ""),
        ("", ""),
        *tool_turns,
        ("user", "last"),
    ]
    assert get_new_turns(actual[None]) == [("user", "x")]
    assert get_new_turns(actual[2]) == [("user", long_text), ("assistant", "</s>")]
    assert [window.over_budget for window in actual[2]] == [True, False]
    assert windows_by_conversation(spark, []) == {}


def test_splits_only_conversations_exceeding_first_segment(spark):
    turn_ids = {1: range(16), 2: range(17), 3: [0, 900], 4: [40], None: [0, None]}
    rows = [
        (conv_id, n, "user", generate_text(1, 20))
        for conv_id in turn_ids
        for n in turn_ids[conv_id]
    ]
    actual = windows_by_conversation(spark, rows)
    assert {
        conv_id: {window.is_split for window in actual[conv_id]} for conv_id in actual
    } == {conv_id: {conv_id != 1} for conv_id in turn_ids}
    assert all(
        len(get_new_turns(actual[conv_id])) == len(turn_ids[conv_id])
        for conv_id in turn_ids
    )


def test_policy_rejects_zero_token_budget():
    with pytest.raises(ValueError):
        WindowPolicy(budget=0)
