"""Tests for source mixing: targets against an iterative reference, scheduling and full blocks."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    stored,
    split_words,
)
from tillhouse.llm import mixing
from tillhouse.operators.frames import literal_frame


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(report, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(source_sizes)
    actual = Counter((row.doc_id, row.size, row.source) for row in report)
    assert actual == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    for row in report:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.mark.parametrize("slots", [0, 1, 2, 6, 144, 1000, 30_030, 65_536])
def test_golden_stride_visits_each_slot_once_with_low_discrepancy(slots):
    points = np.arange(slots) * mixing.golden_stride(slots) % max(slots, 1)
    assert sorted(points) == list(range(slots))
    for share in (0.03, 0.3, 0.5):
        assert (np.abs(np.cumsum((points < share * slots) - share)) < 5).all()


@pytest.mark.usefixtures("like_a_cluster")
def test_schedule_interleaves_sources_in_proportion_to_quotas(spark):
    quotas = {0: 500, 1: 0, 2: 199, 3: 1, 4: 100}
    sources_df = literal_frame(spark, quotas.items(), "number bigint, blocks bigint")
    schedule = sorted(mixing.build_source_schedule(sources_df).collect())
    assert [row.slot for row in schedule] == list(range(800))
    for source_id, quota in quotas.items():
        assert [row.block for row in schedule if row.number == source_id] == list(
            range(quota)
        )
        deviation = np.cumsum(
            [(row.number == source_id) - quota / 800 for row in schedule]
        )
        assert np.abs(deviation).max() < 3


@pytest.mark.usefixtures("like_a_cluster")
def test_mixes_edge_case_rows_into_full_blocks(spark):
    sources = cycle(["hot", "Z", "hot", "é", "hot", None, "😀", "￿", ""])
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, 2 * n) for n in range(40)],
        generate_text(0, 3000),
    ]
    rows = [
        (doc_id, text, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    rows += [(None, "no id", "Z"), (3, "same id", "Z"), (99, None, "silent")]
    docs_df = create_documents_df(
        spark, [(*row[:2], "en", row[2]) for row in rows + rows[:20]]
    )
    mix_plan = mixing.plan_mix(docs_df, block_words=16)
    report = mix_plan.report().collect()
    assert_meets_targets(report, rows)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(mix_plan.report())
    )

    words_per_slot = defaultdict(int)
    for span in mix_plan.spans.orderBy("slot", "offset").collect():
        assert span.offset == words_per_slot[span.slot]
        words_per_slot[span.slot] += span.words
    assert list(words_per_slot) == list(range(len(words_per_slot)))
    assert sum(num_words != 16 for num_words in words_per_slot.values()) <= 7

    mixed_df = mixing.apply_mix(docs_df, mix_plan)
    assert mixed_df.columns == docs_df.columns
    actual_word_counts = Counter()
    planned_word_counts = Counter()
    for row in mixed_df.collect():
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _ in rows
            if text
        )
        actual_word_counts[row.doc_id] += len(split_words(row.text))
    for row in report:
        planned_word_counts[row.doc_id] += row.taken
    assert actual_word_counts == planned_word_counts


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [(n, generate_text(n, 10), "en", ["a", None, "c"][n % 3]) for n in range(30)]
    mix_plan = mixing.plan_mix(
        create_documents_df(spark, rows), {"a": 3, None: 1}, budget=0.4
    )
    sampled_words = mix_plan.report().groupBy("source").sum("taken").collect()
    assert dict(sampled_words) == {"a": 90, None: 30, "c": 0}


def test_empty_input_returns_empty_plan(spark):
    assert mixing.plan_mix(create_documents_df(spark, [])).report().collect() == []


def test_mix_is_deterministic_regardless_of_partitioning(spark, sample_dir, configure):
    report = mixing.source_mix(spark, sample_dir).collect()
    assert_meets_targets(
        report, stored(sample_dir, "documents", "doc_id, text, source")
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(mixing.source_mix(spark, sample_dir).collect()) == sorted(report)
