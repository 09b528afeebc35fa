"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4
CHUNK_CHARS = 4_096

# Split patterns of the byte-level pre-tokenizer. The lookahead is slow and only matters for runs of whitespace.
NON_WHITE_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
)
PRETOKENIZE_PATTERN = NON_WHITE_SPACE_PATTERN + r"|\s+(?!\S)|\s+"
PRETOKENIZE_PATTERN_NO_RUNS = NON_WHITE_SPACE_PATTERN + r"|\s"
WHITE_SPACE_RUN = re.compile(r"[\t\n\r \xa0]{2}")
# A space followed by a non-whitespace character always starts a new pre-token, so it is a safe chunk boundary.
CHUNK_PATTERN = re.compile(rf"(?s).{{1,{CHUNK_CHARS}}}(?= \S|\Z)|.+?(?= \S|\Z)")
# Latin, Greek and Cyrillic letters, typographic punctuation, and the earliest CJK characters. These ranges are
# classified identically across the Unicode versions in use.
PLAIN_TEXT_PATTERN = re.compile(
    r"[\t\n\r -~\xa0-\u04ff\u2010-\u2027\u3001-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]*+"
)
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. ``ranks`` is set only for a plain byte-level BPE with ids in merge order."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read the file once on the driver, so executors do not need access to it."""
        definition = Path(path).read_text("utf-8")
        return cls(definition, _extract_merge_ranks(json.loads(definition)))


class Encoder:
    """Encodes text as little-endian uint32 token ids. Special tokens are neither added nor recognised in the input.

    For a byte-level BPE, plain-text chunks take a fast path through ``tiktoken``, which produces the same ids several
    times faster. Everything else falls back to ``tokenizers``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._mergers: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> bytes:
        if self._vocabulary.ranks is None:
            return self._encode_any(text)
        return b"".join(map(self._encode_stretch, CHUNK_PATTERN.findall(text)))

    def _encode_stretch(self, chunk: str) -> bytes:
        if len(chunk) > CHUNK_CHARS or not PLAIN_TEXT_PATTERN.fullmatch(chunk):
            return self._encode_any(chunk)
        pattern = (
            PRETOKENIZE_PATTERN
            if WHITE_SPACE_RUN.search(chunk)
            else PRETOKENIZE_PATTERN_NO_RUNS
        )
        if pattern not in self._mergers:
            ranks = self._vocabulary.ranks
            self._mergers[pattern] = tiktoken.Encoding(
                "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return (
            self._mergers[pattern]
            .encode_to_numpy(chunk)
            .astype("<u4", copy=False)
            .tobytes()
        )

    def _encode_any(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256)
    )
    byte_tokens = [
        chr(code_point) for code_point in (*PRINTABLE_BYTES, *code_point_to_byte)
    ]
    if not vocab.keys() >= set(byte_tokens) or any(
        vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(code_point_to_byte).encode("latin-1"): vocab[token]
        for token in (*byte_tokens, *merged_tokens)
    }
