"""Tests for sequence packing: every token of every document is packed exactly once."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored,
)
from tillhouse.llm import packing, tokens
from tillhouse.llm.tokens import TokenEncoder, load_tokenizer, get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(packing.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return load_tokenizer(vocabulary)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_largest_differencing_matches_known_partitions():
    assert sorted(load for load, _ in packing.balance_windows([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in packing.balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("count", [1, 3, 10, 80])
def test_largest_differencing_matches_reference_implementation(count):
    sizes = random.Random(count).sample(range(1, 10**9), 60)
    partitions = [[size] + [0] * (count - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(left), sorted(right, reverse=True))]
        )
    loads = sorted(load for load, _ in packing.balance_windows(sizes, count))
    assert loads == sorted(filter(None, partitions[0]))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_pack_windows_assigns_every_item_within_capacity(sizes):
    windows = packing.pack_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 20 for window in windows)


@settings(database=None, deadline=None)
@given(
    text=st.text(st.sampled_from("aB's1.Σ́ \n\x1c\xa0") | st.characters(codec="utf-8"))
)
def test_cached_word_encoding_matches_tokenizer(tokenizer, text):
    encoder = TokenEncoder(tokenizer, {}, "H")
    repeated_text = f"{text} {text}"
    assert encoder.by_word
    assert encoder.encode(repeated_text.encode(), 1).tolist() == encode_with_eos(
        tokenizer, repeated_text
    )


def test_latin_letter_encoding_matches_tokenizer(tokenizer):
    encoder = TokenEncoder(tokenizer, {}, "H")
    letters = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
    text = " ".join(
        f"{letter} a{letter}{letter}, {letter}B?! {letter}'s." for letter in letters
    )
    assert encoder.by_letters
    assert encoder.encode(text.encode(), 1).tolist() == encode_with_eos(tokenizer, text)


@pytest.mark.parametrize("memory", [1000, tokens.REMEMBERED_BYTES])
def test_batch_encoding_matches_tokenizer_regardless_of_cache_size(
    tokenizer, monkeypatch, memory
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", memory)
    encoder = TokenEncoder(tokenizer, {}, "H")
    # The last text is synthetic, deliberately invalid UTF-8.
    edge_case_batch = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [
        b"caf\xc3 \xff. ab\xc3,"
    ]
    batches = [
        [f"{generate_text(n, 9 * n)}. ka, ?".encode() for n in range(size)]
        for size in (2, 9, 0, 12)
    ]
    for batch in [edge_case_batch, *batches, edge_case_batch]:
        expected = [
            encode_with_eos(tokenizer, text.decode(errors="replace")) for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in encoder.encode_all(batch, 1)
        ] == expected


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    tokenizer = load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    text = "one two\n\n three"
    encoder = TokenEncoder(tokenizer, {}, "I")
    assert encoder.encode(text.encode(), 1).tolist() == encode_with_eos(tokenizer, text)


@pytest.mark.usefixtures("like_a_cluster")
def test_packing_round_trips_all_rows_regardless_of_partitioning(
    spark, vocabulary, tokenizer
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[generate_text(n, 3 * n) for n in range(40)],
                generate_text(0, 3000),
            ]
        )
    )
    rows += [rows[20], (None, "no id")]
    docs_df = create_documents_df(spark, rows)
    chunks_df, coalesced_chunks_df = (
        packing.pack_documents(df, vocabulary, capacity=128, pieces_per_shard=100)
        for df in (docs_df, docs_df.coalesce(1))
    )
    chunks = chunks_df.collect()
    assert sorted(chunks, key=str) == sorted(coalesced_chunks_df.collect(), key=str)
    assert_contiguous(chunks, 128)

    sequences = {
        row.sequence_id: row
        for row in packing.build_training_sequences(chunks_df).collect()
    }
    unpacked = []
    for chunk in chunks:
        assert chunk.offset in sequences[chunk.sequence_id].offsets
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ][: chunk.length]
        unpacked.append(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, token_ids.tolist())
        )
    expected = [
        (doc_id, start, len(token_ids), token_ids[start : start + 128])
        for doc_id, token_ids in [
            (doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows
        ]
        for start in range(0, len(token_ids), 128)
    ]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.sampled_from([0, 0.05, 0.3, 1]))
def test_compaction_limits_padding_and_preserves_all_tokens(sizes, max_padding):
    initial_windows = packing.pack_windows(sizes, 20)
    windows = packing.compact_windows(initial_windows, sizes, 20, max_padding)
    window_tokens = [
        [(item, pos) for item, *span in window for pos in range(*span)]
        for window in windows
    ]
    assert sorted(sum(window_tokens, [])) == [
        (item, pos) for item, size in enumerate(sizes) for pos in range(size)
    ]
    assert all(0 < len(window) <= 20 for window in window_tokens)
    assert 20 * len(windows) - sum(sizes) <= max(
        19, max_padding * 20 * len(windows) + 1e-9
    )
    if len(windows) == len(initial_windows):
        assert sum(map(len, windows)) == len(sizes)


def test_splits_documents_just_over_half_capacity_to_fill_sequences(
    spark, vocabulary, tokenizer
):
    rows = [(n, " ".join(str(n * 7**80)[:65])) for n in range(1, 200)]
    chunks = packing.pack_documents(
        create_documents_df(spark, rows), vocabulary, capacity=128, max_padding=0.02
    ).collect()
    sequence_lengths = assert_contiguous(chunks, 128).values()
    assert sum(sequence_lengths) >= 0.98 * 128 * len(sequence_lengths)
    unpacked = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(unpacked[chunk.doc_id]) and chunk.doc_tokens == 66
        unpacked[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert unpacked == {
        doc_id: encode_with_eos(tokenizer, text) for doc_id, text in rows
    }


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert (
        packing.pack_documents(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_packs_sample_corpus_with_under_one_percent_padding(
    spark, sample_dir, tokenizer
):
    token_ids_by_doc = {
        doc_id: encode_with_eos(tokenizer, text)
        for doc_id, text, *_ in stored(sample_dir, "documents")
    }
    chunks = packing.packed_pieces(spark, sample_dir).collect()
    for chunk in chunks:
        expected_ids = np.array(
            token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_ids)
    sequence_lengths = assert_contiguous(chunks, 2048).values()
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == sum(sequence_lengths)
        > 0.99 * 2048 * len(sequence_lengths)
    )
