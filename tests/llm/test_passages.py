"""Tests for passage deduplication: removed spans, retained text and partition independence."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored,
    split_words,
)
from tillhouse.llm import passages

CHUNKER = passages.Chunker()


def test_gear_hash_matches_rolling_definition():
    data = generate_text(0, 30).encode()
    state = 0
    expected = []
    for byte in data:
        state = (2 * state + int(passages.GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert passages.compute_gear_hashes(data).tolist() == expected


@pytest.mark.parametrize("letters", [1, 6])
def test_fifty_word_passage_shares_digest_across_offsets(letters):
    for seed in range(300):
        passage = " ".join(word[:letters] for word in generate_text(seed, 50).split())
        texts = [
            f"{generate_text((seed, n), 3 * n)} {passage}\n{generate_text((n, seed), 20)}"
            for n in (0, 7)
        ]
        assert len(np.intersect1d(*[CHUNKER.runs(text.encode())[0] for text in texts]))


def test_insertion_changes_only_nearby_digests():
    words = generate_text(1, 2000).split()
    edited = [*words[:700], "inserted", *words[700:]]
    before, after = (
        CHUNKER.runs(" ".join(tokens).encode())[0] for tokens in (words, edited)
    )
    assert 0 < len(np.setdiff1d(before, after)) < 12 < len(before) / 20


@pytest.mark.usefixtures("like_a_cluster")
def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text("shared", 120)
    notice = generate_text("notice", 19)
    long_text = generate_text("long", 30_000)
    passage_interior = " ".join(passage.split()[20:-24])
    unique_parts = {
        n: (
            f"é😀{n} {generate_text(n, 10 + n)}",
            f"then{n} {generate_text(-n - 1, 30)}",
        )
        for n in range(12)
    }
    texts = {n: f" {passage} ".join(parts) for n, parts in unique_parts.items()}
    texts |= {
        20: passage.replace(" ", "\n "),
        21: long_text,
        22: long_text,
        None: texts[0],
    }
    texts |= {23: f"{generate_text(23, 80)} and {generate_text(23, 80)}"}
    unchanged_texts = {
        100 + n: f"own{n} {notice} end{n} {generate_text(100 + n, 60)}"
        for n in range(9)
    }
    unchanged_texts |= {200 + n: text for n, text in enumerate(EDGE_CASE_TEXTS * 2)} | {
        0: texts[0],
        21: long_text,
    }
    texts |= unchanged_texts
    documents_df = create_documents_df(
        spark, [*texts.items(), (0, texts[0]), (5, texts[5])]
    )

    deduplicated_df, single_partition_df = map(
        passages.remove_repeated_passages, (documents_df, documents_df.coalesce(1))
    )
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == [
        *documents_df.columns,
        "removed_words",
        "removed_spans",
    ]
    assert len(rows) == len(texts) + 2 and sorted(rows, key=str) == sorted(
        single_partition_df.collect(), key=str
    )
    for row in rows:
        remaining_text = texts[row.doc_id]
        for start, stop in reversed(row.removed_spans):
            remaining_text = remaining_text[:start] + remaining_text[stop:]
        assert row.text == remaining_text
        assert row.removed_words == len(split_words(texts[row.doc_id])) - len(
            split_words(remaining_text)
        )
        assert (row.removed_words == 0) == (row.doc_id in unchanged_texts)
        assert (passage_interior in " ".join(split_words(remaining_text))) == (
            row.doc_id == 0
        )
    output_texts = {row.doc_id: row.text for row in rows}
    assert output_texts[22] == output_texts[None] == "" and output_texts[23].startswith(
        generate_text(23, 80)
    )
    assert all(output_texts[n] == " ".join(unique_parts[n]) for n in range(1, 12))


def test_empty_input_returns_no_rows(spark):
    assert (
        passages.remove_repeated_passages(create_documents_df(spark, [])).collect()
        == []
    )


def assert_only_duplicates_removed(texts, deduplicated_df, window_size=50):
    """Check removed spans against a brute-force search and return the number of words removed."""
    spans_by_doc_id = {
        row.doc_id: row.removed_spans for row in deduplicated_df.collect()
    }
    seen, removed_count = set(), 0
    for doc_id, text in texts:
        words = split_words(text)
        duplicate_indices = set()
        for start in range(len(words) - window_size + 1):
            if (
                passage_hash := hash(tuple(words[start : start + window_size]))
            ) in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(passage_hash)
        word_spans = [
            [len(split_words(text[:offset])) for offset in span]
            for span in spans_by_doc_id[doc_id]
        ]
        assert {
            index for span in word_spans for index in range(*span)
        } == duplicate_indices, doc_id
        removed_count += len(duplicate_indices)
    return removed_count


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("chunker", [CHUNKER, passages.Chunker(20, 4)])
def test_removes_overlapping_and_periodic_duplicates_at_exact_word_boundaries(
    spark, chunker
):
    rng = random.Random(0)
    source_words = generate_text("source", 4000).split()

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.choice([19, 25, 49, 50, 51, 90])]

    texts = [
        " ".join([*sample_excerpt(), f"own{n}", *sample_excerpt(), *sample_excerpt()])
        for n in range(150)
    ]
    texts += [" ".join(sample_excerpt()) for _ in range(100)]
    for period in range(1, 30):
        texts.append(
            " ".join((generate_text(period, period).split() * 60)[: 50 + period])
        )
    rows = list(enumerate(texts + texts[::7]))
    deduplicated_df = passages.remove_repeated_passages(
        create_documents_df(spark, rows + rows[::9]), chunker
    )
    assert assert_only_duplicates_removed(rows, deduplicated_df, chunker.passage_words)


def test_corpus_deduplication_matches_brute_force(spark, sample_dir):
    texts = stored(sample_dir, "documents", "doc_id, text")
    assert assert_only_duplicates_removed(
        texts, passages.deduplicated_passages(spark, sample_dir)
    )
