"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tillhouse.definitions import definition
from tillhouse.llm import near_duplicates
from tillhouse.llm.shingles import JaccardThreshold
from tillhouse.operators.frames import literal_frame


def brute_force_duplicate_groups(texts, threshold, width):
    shingle_sets = []
    for words in [(text or "").encode().lower().split() for text in texts]:
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    ]


def generate_near_duplicates(seed):
    """Apply successive random edits to a few base texts so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for num_words in (2, 7, 12, 25, 60, 150):
        variants = [generate_text((seed, num_words), num_words).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + num_words // 20)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "xYz", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(["both"] * 5 + ["one", "other"]), max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.integers(0, 30),
)
def test_similar_sets_share_a_join_key_within_both_size_bounds(
    memberships, threshold, boundary
):
    if not memberships or memberships.count("both") < threshold * len(memberships):
        return
    shingles = np.random.default_rng(0).integers(0, 2**63, len(memberships), np.uint64)
    left, right = (
        shingles[np.isin(memberships, ["both", side])] for side in ("one", "other")
    )
    eligible_keys = []
    for shingle_set, candidate_set in ((left, right), (right, left)):
        keys, max_sizes = JaccardThreshold(threshold).keys(
            len(shingle_set), shingle_set, boundary
        )
        eligible_keys.append(keys[max_sizes >= len(candidate_set)])
    assert len(np.intersect1d(*eligible_keys))


@pytest.mark.parametrize(
    ("threshold", "width", "boundary"), [(0.75, 5, 30), (0.6, 2, None)]
)
def test_connected_components_match_brute_force(spark, threshold, width, boundary):
    long_text = generate_text("long", 20_000)
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO",
        "É",
        "é",
    ]
    texts += [long_text, f"{long_text} more", "a b c d e f g", "a b c d e f g h"]
    docs_df = create_documents_df(spark, enumerate(texts))
    groups_df = near_duplicates.find_near_duplicate_groups(
        docs_df, threshold, width, boundary, 9000
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, threshold, width
    )


def test_finds_similar_pair_that_matches_no_posting_list_leader(spark):
    # The last two texts match only each other, but their shared shingles all occur in more central texts.
    words = generate_text("pair", 60).split()
    halves = " ".join(words[:40]), " ".join(words[20:])
    texts = [
        f"{half} {generate_text(half, 200)} tail{n}"
        for half in halves
        for n in range(3)
    ]
    texts += [f"{' '.join(words)} {generate_text(n, 9)}" for n in range(2)]
    docs_df = create_documents_df(spark, enumerate(texts))
    groups_df = near_duplicates.find_near_duplicate_groups(docs_df, boundary=0)
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
        6,
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplicates_large_group_with_few_probes(spark, monkeypatch):
    original_probed_links = near_duplicates._probed_links
    probe_counts = []

    def count_probes(sets_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_probed_links(sets_df, probes_df, *args)

    monkeypatch.setattr(near_duplicates, "_probed_links", count_probes)
    words = generate_text("hot", 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 :]]))
        for n in range(900)
    ]
    rows += [rows[0], rows[1], (None, rows[0][1]), (1000, None), (1001, None)]
    docs_df = create_documents_df(spark, rows)
    groups_df = near_duplicates.find_near_duplicate_groups(docs_df, shard_bytes=300_000)
    deduped_df = near_duplicates.drop_near_duplicates(docs_df, groups_df)
    assert groups_df.count() == len(rows) > sum(probe_counts)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        0,
        1000,
        1001,
        None,
    ]


def test_size_boundary_limits_subset_enumeration_to_where_it_is_cheaper(spark):
    schema = "digest int, size bigint, spare bigint, list_entries bigint"
    sets_df = literal_frame(
        spark, [(1, 4, 1, 900), (2, 12, 3, 4000), (3, 90, 22, 50)], schema
    )
    assert near_duplicates.choose_size_boundary(sets_df) == 13
    assert near_duplicates.choose_size_boundary(sets_df.filter("digest = 3")) == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.find_near_duplicate_groups(
            create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_sample_corpus_groups_match_sql_definition(spark, sample_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = conn.sql(definition("jaccard_components")).to_arrow_table()
    assert_same_rows(
        near_duplicates.jaccard_components(spark, sample_dir).toArrow(), expected
    )
