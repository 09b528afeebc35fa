import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import queries
from roomtide.llm.packing import (
    PackingConfig,
    DocumentPiece,
    partition_by_differencing,
    pack_windows,
    pack_documents,
    build_sequences,
)
from roomtide.llm.tokenizer import PLAIN_TEXT_PATTERN, Encoder, Vocabulary, pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    shuffle_documents,
)
from tests.support import collect_sorted_rows


def load(filename):
    """Load a tokenizer file and return its vocabulary and a reference encode function backed by ``tokenizers``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (
        Vocabulary.read(path),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


VOCABULARY, ids_of = load(queries.TOKENIZER_FILE)
ENCODER = Encoder(VOCABULARY)


def assert_contiguous_packing(pieces, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the padding ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from(
            [*" \n\t\xa0\x85\x1c\u3000", "  ", "'s", "the", "<|endoftext|>"]
        )
    )
)
def test_chunked_encoding_matches_full_text_encoding(parts):
    for text in (
        "".join(parts),
        "".join(filter(PLAIN_TEXT_PATTERN.fullmatch, parts)),
        "word " * 818 + "".join(parts),
    ):
        assert ENCODER.encode(text) == pack_ids(ids_of(text))


def test_encoding_matches_reference_for_all_plain_characters_and_tokenizer_types():
    assert VOCABULARY.ranks
    plain_chars = filter(PLAIN_TEXT_PATTERN.fullmatch, map(chr, range(0xD800)))
    text = " ".join(
        f"a{character}1{character}{character}'s" for character in plain_chars
    )
    assert ENCODER.encode(text) == pack_ids(ids_of(text))
    word_bpe_vocab, encode_word_bpe = load("word_bpe_49k.json")
    assert word_bpe_vocab.ranks is None and Encoder(word_bpe_vocab).encode(
        text
    ) == pack_ids(encode_word_bpe(text))


def test_differencing_matches_known_karmarkar_karp_partitions():
    pieces = [DocumentPiece(i, 0, length) for i, length in enumerate([8, 7, 6, 5, 4])]
    assert [
        [
            total_length
            for total_length, _ in partition_by_differencing(pieces, num_bins)
        ]
        for num_bins in (2, 3)
    ] == [[14, 16], [8, 11, 11]]


@pytest.mark.parametrize(
    "choices", [[1_100], [2_047], [700, 1_500], [1], [2_048, 4_096], range(1, 9_000)]
)
def test_window_padding_is_bounded_for_any_length_distribution(choices):
    lengths = random.Random(1).choices(choices, k=300)
    windows = pack_windows(lengths, 2_048, 0.03)
    assert max(sum(piece.length for piece in window) for window in windows) <= 2_048
    assert len(windows) <= sum(lengths) / 2_048 / 0.97 + 2
    packed_lengths = [0] * len(lengths)
    for doc_index, start, length in sorted(
        piece for window in windows for piece in window
    ):
        assert packed_lengths[doc_index] == start
        packed_lengths[doc_index] += length
    assert packed_lengths == lengths


def test_each_token_is_packed_exactly_once_on_sample_data(spark, medium_dir):
    pieces = queries.packed_documents(spark, medium_dir).collect()
    assert assert_contiguous_packing(pieces, 2_048) < 0.03
    remaining_ids = {
        row.doc_id: [*ids_of(row.text), 1]
        for row in queries.read_table(spark, medium_dir, "documents").collect()
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = remaining_ids[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(pack_ids(token_ids[: piece.length])),
            piece.start + len(token_ids),
        )
        del token_ids[: piece.length]
    assert not any(remaining_ids.values())


def test_edge_case_rows_are_fully_packed_and_padded_regardless_of_input_order(spark):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS, generate_text(1, 50_000), " " * 5_000]),
        (None, "no id", None),
        *[(77, generate_text(2, 40), "web")] * 60,
    ]
    config = PackingConfig(end_id=50_256, capacity=64, pool_bytes=4_000)
    pieces_df = pack_documents(documents(spark, rows), VOCABULARY, config)
    assert_contiguous_packing(pieces_df.collect(), 64)
    assert collect_sorted_rows(
        pack_documents(shuffle_documents(spark, rows), VOCABULARY, config)
    ) == collect_sorted_rows(pieces_df)

    padded = np.array(
        [
            np.frombuffer(row.ids, "<u4")
            for row in build_sequences(pieces_df, 64, pad_id=60_000).collect()
        ]
    )
    assert padded.shape[1] == 64
    assert Counter(padded[padded != 60_000].tolist()) == Counter(
        token for row in rows for token in [*ids_of(row[1]), 50_256]
    )


def test_empty_input_returns_empty_result(spark):
    assert pack_documents(
        documents(spark, []), VOCABULARY, queries.PACKING_CONFIG
    ).isEmpty()
