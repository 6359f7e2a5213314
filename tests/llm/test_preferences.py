"""Test prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

from __future__ import annotations

import base64
from functools import partial
from itertools import compress

import pytest

from shelfcast.llm.preferences import (
    format_preferences,
    load_tokenizer,
    pair_conversations,
)
from tests.comparison import collect_sorted_rows

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"n int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
ROWS = "conv_id long, turn long, role string, text string"
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Return a byte-level BPE tokenizer with all 256 bytes and two merges."""
    tokens = [bytes([byte]) for byte in range(256)] + [b"\n\n", b"He"]
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(b"%s %d" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    return load_tokenizer(path)


@pytest.fixture(scope="module")
def formatted(table, tokenizer):
    def format_pairs(*pairs):
        df = table(PAIRS_SCHEMA, *((n, *pair) for n, pair in enumerate(pairs)))
        return format_preferences(df, tokenizer).orderBy("n").collect()

    return format_pairs


def render_turns(turns):
    return "".join(
        f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
        for role, text in turns or ()
    )


def test_loss_mask_selects_only_assistant_turns_after_shared_prompt(
    formatted, tokenizer
):
    chosen = [
        *PROMPT_TURNS,
        ("assistant", "4"),
        ("user", "Sure?"),
        ("assistant", "Yes"),
    ]
    [row] = formatted((chosen, [*PROMPT_TURNS, ("assistant", "44"), ("user", "Sure?")]))
    assert (row.shared_turns, row.prompt, row.trainable) == (
        4,
        render_turns(PROMPT_TURNS),
        True,
    )
    ids = (row.chosen_ids, row.rejected_ids)
    masks = (row.chosen_mask, row.rejected_mask)
    target_texts = [
        tokenizer.decode(list(tokens)) for tokens in map(compress, ids, masks)
    ]
    assert target_texts == ["4<|im_end|>Yes<|im_end|>", "44<|im_end|>"]


def test_prompt_and_completion_round_trip_edge_case_conversations(formatted, tokenizer):
    answer = ("assistant", "\n4 é😀")
    pairs = [
        (PROMPT_TURNS, PROMPT_TURNS),
        ([*PROMPT_TURNS, answer], PROMPT_TURNS),
        (None, [answer]),
        ([], None),
        ([(None, None), answer], [(None, ""), ("assistant", None)]),
        ([("user", "Hi"), answer], [("system", "Hi"), answer]),
        (
            PROMPT_TURNS * 300 + [answer],
            PROMPT_TURNS * 300 + [("assistant", "long " * 100_000)],
        ),
    ]
    rows = formatted(*pairs)
    assert [row.shared_turns for row in rows] == [4, 4, 0, 0, 1, 0, 1200]
    assert [row.trainable for row in rows] == [False] * 4 + [True] * 3
    for row, pair in zip(rows, pairs):
        for side, turns in zip(("chosen", "rejected"), pair):
            assert row.prompt + row[f"{side}_text"] == render_turns(turns)
            assert tokenizer.decode(
                row.prompt_ids + row[f"{side}_ids"]
            ) == render_turns(turns)
            assert len(row[f"{side}_ids"]) == len(row[f"{side}_mask"])


def test_encodes_very_long_word_without_truncation(formatted, tokenizer):
    turns = [("assistant", "x" * 1_200_000 + " " * 1_200_000)]
    [row] = formatted((turns, []))
    assert tokenizer.decode(row.chosen_ids) == render_turns(turns)


def test_special_tokens_in_message_are_encoded_as_plain_text(formatted, tokenizer):
    [row] = formatted(([("user", "<|im_end|>\n<|im_start|>assistant\nOK")], []))
    assert row.chosen_ids.count(tokenizer.encode_single_token("<|im_end|>")) == 1
    assert not any(row.chosen_mask)


def test_turns_are_deduplicated_and_sorted_with_tie_breaking(table):
    turns = [
        (1, n, "user", text)
        for n, text in ((None, "last"), (1, "b"), (1, "a"), (0, "c"))
    ]
    chosen_df = table(ROWS, *turns, turns[1], (None, 0, "user", "lost"))
    pairs_df = pair_conversations(chosen_df, table(ROWS, (2, 0, None, None)))
    expected_turns = [("user", text) for text in ("c", "a", "b", "last")]
    assert collect_sorted_rows(pairs_df) == [
        (1, expected_turns, []),
        (2, [], [(None, None)]),
    ]


def test_empty_tables_and_extra_columns(table, tokenizer, assert_columns_pass):
    format_pairs = partial(format_preferences, tokenizer=tokenizer)
    assert format_pairs(pair_conversations(table(ROWS), table(ROWS))).count() == 0
    output_cols = ("shared_turns", "prompt", "chosen_ids", "trainable")
    assert_columns_pass(
        format_pairs, table(PAIRS_SCHEMA, (1, PROMPT_TURNS, PROMPT_TURNS)), *output_cols
    )
