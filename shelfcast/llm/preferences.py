"""Format conversation pairs for preference training."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import (
    to_valid_utf8,
    common_prefix_length,
    unique_column_name,
)
from shelfcast.llm.runtime import annotate_rows

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
UNKNOWN_ROLE = "unknown"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunks end before a word's leading space, where the tokenizer splits anyway. A split is forced
# elsewhere only in long runs with no such boundary, which would overflow the tokenizer's stack.
_TEXT_PIECE = re.compile(r".{1,8192}\Z|.{0,8191}\S(?= )|.{8192}", re.DOTALL)
_SIDES = ("chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering and tokenizing conversations.

    Each turn consists of ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.
    Both markers are single special tokens outside the base vocabulary. The loss mask covers the
    text and end marker of turns whose role is in ``trained_roles``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            header = F.concat(F.lit(self.turn_start), turn["role"], F.lit("\n"))
            return F.concat(header, turn["text"], F.lit(self.turn_end + "\n"))

        return F.array_join(F.transform(turns, render_turn), "")

    def encode(
        self, turns: list[dict], tokenizer: tiktoken.Encoding
    ) -> tuple[list, list]:
        """Return token ids and a loss mask. Special tokens in the text encode as ordinary text."""
        start_id, end_id = map(
            tokenizer.encode_single_token, (self.turn_start, self.turn_end)
        )
        newline_ids = tokenizer.encode_ordinary("\n")
        token_ids, loss_mask = [], []
        for turn in turns:
            header = [start_id, *_encode_text(turn["role"], tokenizer), *newline_ids]
            body = [*_encode_text(turn["text"], tokenizer), end_id]
            is_trained = turn["role"] in self.trained_roles
            token_ids += header + body + newline_ids
            loss_mask += (
                [False] * len(header)
                + [is_trained] * len(body)
                + [False] * len(newline_ids)
            )
        return token_ids, loss_mask


def load_tokenizer(
    path: str | None = None, template: ChatTemplate = ChatTemplate()
) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, by default in the ``TOKENIZER_DIR`` directory."""
    vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    next_token_id = max(ranks.values()) + 1
    special_tokens = {
        template.turn_start: next_token_id,
        template.turn_end: next_token_id + 1,
    }
    return tiktoken.Encoding(
        vocab_path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def pair_conversations(
    chosen_df: DataFrame, rejected_df: DataFrame, id_col: str = "conv_id"
) -> DataFrame:
    """Group two tables of ``turn``, ``role`` and ``text`` into one row per id, in one shuffle.

    Returns the id and the ``chosen`` and ``rejected`` arrays; other columns are dropped. Turns are
    sorted by ``turn``, nulls last, with ties broken by role and text. Rows are deduplicated, rows
    with a null id are dropped, and a missing side becomes an empty array. Each conversation is one
    training example and, like any single text, must fit in one row.
    """

    def pack_turns(df: DataFrame, side: str) -> DataFrame:
        turn = F.struct(
            F.col("turn").isNull().alias("unplaced"), "turn", "role", "text"
        )
        return df.select(F.col(id_col).alias("id"), turn.alias(side))

    def collect_turns(side: str) -> Column:
        sorted_turns = F.sort_array(F.collect_set(side))
        return F.transform(
            sorted_turns, lambda turn: turn.dropFields("unplaced", "turn")
        ).alias(side)

    turns_df = pack_turns(chosen_df, "chosen").unionByName(
        pack_turns(rejected_df, "rejected"), True
    )
    turns_df = turns_df.filter(F.col("id").isNotNull())
    return turns_df.groupBy(F.col("id").alias(id_col)).agg(*map(collect_turns, _SIDES))


def format_preferences(
    pairs: DataFrame,
    tokenizer: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split the ``chosen`` and ``rejected`` conversations into one prompt and two completions.

    Both columns are arrays of ``role`` and ``text`` structs. Their longest common prefix of whole
    turns is rendered and tokenized once. Adds:

    - ``shared_turns``, ``prompt`` and ``prompt_ids``;
    - ``chosen_text``, ``chosen_ids`` and ``chosen_mask``, and their rejected equivalents. The
      prompt followed by a completion reproduces the full conversation, as text and as tokens;
    - ``trainable``, which is true only if both completions have tokens that count toward the loss.
      Pairs that are identical, or where one is a prefix of the other, are kept but not trainable.

    Null conversations and null texts are treated as empty, and null roles as ``unknown``. Nothing
    is truncated. Duplicate rows are formatted identically, empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    broadcast_tokenizer = pairs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(prompt: list[dict], chosen: list[dict], rejected: list[dict]) -> tuple:
        encoded = [
            template.encode(turns, broadcast_tokenizer.value)
            for turns in (prompt, chosen, rejected)
        ]
        return encoded[0][0], *encoded[1], *encoded[2]

    parts_col = unique_column_name(pairs, "parts")
    prefix_length = F.col("shared_turns")
    chosen, rejected = map(_fill_conversation_nulls, _SIDES)
    parts = F.array(
        F.slice(chosen, 1, prefix_length),
        *(F.slice(t, prefix_length + 1, F.size(t)) for t in (chosen, rejected)),
    )
    split_df = pairs.withColumn(
        "shared_turns", common_prefix_length(chosen, rejected)
    ).withColumn(parts_col, parts)
    turn_arrays = [F.col(parts_col)[i] for i in range(3)]
    text_cols = dict(
        zip(
            ("prompt", "chosen_text", "rejected_text"),
            map(template.render, turn_arrays),
        )
    )
    is_trainable = F.array_contains("chosen_mask", True) & F.array_contains(
        "rejected_mask", True
    )
    tokenized_df = annotate_rows(split_df, turn_arrays, tokenize, _TOKENS_SCHEMA)
    return tokenized_df.withColumns({**text_cols, "trainable": is_trainable}).drop(
        parts_col
    )


def _encode_text(text: str, tokenizer: tiktoken.Encoding) -> Iterator[int]:
    return chain.from_iterable(
        map(tokenizer.encode_ordinary, _TEXT_PIECE.findall(text))
    )


def _fill_conversation_nulls(side: str) -> Column:
    def fill_turn_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(UNKNOWN_ROLE))
        return F.struct(role.alias("role"), to_valid_utf8(turn["text"]).alias("text"))

    return F.coalesce(F.transform(side, fill_turn_nulls), F.array())
