"""Column expressions for formatting and parsing a chat template that round-trips losslessly.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Within roles and texts, the first character of any string that a
tokenizer could interpret as a special token is escaped as an entity, as is any ampersand that starts one of these
entities. All other text is left unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
)

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
# The prefix of this template's special tokens, plus the special tokens of other common templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}


def escape(text: Column) -> Column:
    for character, entity in ESCAPE_ENTITIES.items():
        suffixes = [
            re.escape(reserved[1:])
            for reserved in (*ESCAPE_ENTITIES.values(), *CONTROL_STRINGS)
            if reserved[0] == character
        ]
        text = regexp_replace(
            text, f"{re.escape(character)}(?={'|'.join(suffixes)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    for character, entity in reversed(ESCAPE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def turn_prefix(role: Column) -> Column:
    """Return the prefix of a turn: the start token, escaped role and separator."""
    return concat(lit(TURN_START), escape(role), lit(ROLE_END))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, ROLE_END, 1)
        text = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["stop"] - span["start"]),
    )
    return array_join(transform(span_texts, unescape), "")
