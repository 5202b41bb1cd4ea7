"""Test the generic operators against brute-force results, with hot keys spanning many partitions."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from math import prod

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from tests.compare import get_physical_plan, collect_rows
from tests.shops import parse_utc
from tillhouse.operators import graph, merge, running
from tillhouse.operators.dedup import keep_first, nulls_last
from tillhouse.operators.frames import literal_frame, count_table_rows
from tillhouse.operators.intervals import (
    count_following,
    merge_intervals,
    not_followed_within,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join

pytestmark = pytest.mark.usefixtures("like_a_cluster")

VERSIONED_SCHEMA = "id int, version int, side string"


def collect_row_counts(df):
    return Counter(tuple(row.values()) for row in collect_rows(df))


def minute(offset):
    return parse_utc("2026-03-08T04:00") + timedelta(minutes=offset)


def test_keep_first_breaks_ties_by_content_regardless_of_row_order(spark):
    rows = [
        (1, 5, "b"),
        (1, 5, "a"),
        (1, None, ""),
        (1, 6, None),
        (None, 2, "x"),
        (None, 2, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = literal_frame(spark, ordered_rows, VERSIONED_SCHEMA)
        deduplicated_df = keep_first(df, ["id"], [nulls_last("version")])
        assert collect_row_counts(deduplicated_df) == Counter(
            [(1, 5, "a"), (None, 2, None)]
        )


def test_upsert_applies_only_new_keys_and_strictly_newer_versions(spark):
    old = [(1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (4, None, "old"), (5, 5, "old")]
    new = [(1, 6, "new"), (2, 5, "new"), (3, 4, "new"), (4, 9, "new"), (5, None, "new")]
    target_df = literal_frame(spark, [*old, (6, 5, "old")], VERSIONED_SCHEMA)
    batch_df = literal_frame(spark, [*new, (7, None, "new")], VERSIONED_SCHEMA)

    upserted_df = merge.upsert_newer(target_df, batch_df, "id", "version")
    assert collect_row_counts(upserted_df) == Counter(
        [new[0], *old[1:], (6, 5, "old"), (7, None, "new")]
    )
    assert collect_row_counts(
        merge.upsert_newer(upserted_df, batch_df, "id", "version")
    ) == collect_row_counts(upserted_df)
    changes_df = merge.get_upsert_changes(target_df, batch_df, "id", "version").select(
        "id", "old.side"
    )
    assert collect_row_counts(changes_df) == Counter([(1, "old"), (7, None)])


def test_applying_change_feed_reproduces_new_table(spark):
    old_df = literal_frame(
        spark, [(1, None, "same"), (2, 1, "gone"), (3, 1, None)], VERSIONED_SCHEMA
    )
    new_df = literal_frame(
        spark, [(1, None, "same"), (3, 1, "set"), (4, 1, "came")], VERSIONED_SCHEMA
    )
    changes_df = merge.compute_change_feed(old_df, new_df, "id")
    expected = [
        (2, "delete", 1, "gone"),
        (3, "update", 1, "set"),
        (4, "insert", 1, "came"),
    ]
    assert collect_row_counts(changes_df) == Counter(expected)
    updated_df = merge.apply_changes(old_df, changes_df, "id")
    assert (
        collect_row_counts(updated_df)
        == collect_row_counts(new_df)
        == collect_row_counts(merge.apply_changes(updated_df, changes_df, "id"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = when(col("id") % 10 > 0, 1).otherwise(nullif(col("id"), lit(0)))
    skewed_df = spark.range(0, 20_000, 1, 8).select(
        join_key.alias("key"), xxhash64("id").alias("payload")
    )
    lookup_df = (
        spark.range(100, numPartitions=4)
        .select((col("id") % 50).alias("key"))
        .distinct()
    )

    def run_aggregation(joined_df):
        aggregated_df = joined_df.groupBy("key").agg(F.max("payload"), F.count("*"))
        return set(aggregated_df.collect()), get_physical_plan(aggregated_df)

    actual, plan = run_aggregation(lookup_join(skewed_df, lookup_df, "key", how))
    expected, plain_plan = run_aggregation(skewed_df.join(lookup_df, "key", how))
    assert actual == expected
    assert "skew=true" in plan
    assert "skew=true" not in plain_plan


@pytest.fixture
def keyed_rows():
    """Return (key, position, value) rows skewed toward one hot key, with some null keys."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    return [
        (rng.choice(keys), pos, rng.choice([None] * 5 + [pos % 7]))
        for pos in range(400)
    ]


def test_running_values_carry_across_partitions_of_hot_key(spark, keyed_rows):
    df = literal_frame(spark, keyed_rows, "key string, at int, value int")
    last_values = {}
    running_sums = Counter()
    expected_previous = []
    expected_sums = []
    for key, pos, value in keyed_rows:
        expected_previous.append((key, pos, value, last_values.get(key)))
        expected_sums.append((key, pos, value, running_sums[key]))
        if value is not None:
            last_values[key] = value
            running_sums[key] += value
    value = col("value")
    assert collect_row_counts(
        running.with_previous(df, ["key"], ["at"], x=value)
    ) == Counter(expected_previous)
    assert collect_row_counts(
        running.with_preceding_sum(df, ["key"], ["at"], x=value)
    ) == Counter(expected_sums)


def test_equal_values_share_a_rank(spark):
    values = [number * number % 37 for number in range(100)]
    df = literal_frame(spark, [[value] for value in values], "value int")
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    assert collect_row_counts(running.with_rank(df, "value", "rank")) == Counter(
        expected
    )


def test_exact_median_of_odd_and_even_groups(spark, keyed_rows):
    data = [(key, pos if value is None else None) for key, pos, value in keyed_rows]
    data += [("two", 1), ("two", 4), ("tied", 3), ("tied", 3), ("one", 9)]
    groups = {}
    for key, value in data:
        groups.setdefault(key, []).extend([] if value is None else [value])
    df = literal_frame(spark, data, "key string, value int")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert collect_row_counts(
        running.exact_median(df, ["key"], "value", "median")
    ) == Counter(expected)


def test_intervals_merge_within_max_gap_and_late_interval_bridges_gap(spark):
    def collect_merged(intervals):
        rows = [("s", minute(start), minute(end), 1) for start, end in intervals]
        df = literal_frame(
            spark, rows, "key string, start timestamp, end timestamp, n int"
        )
        merged_df = merge_intervals(
            df, "key", "start", "end", timedelta(minutes=30), [sum_expr]
        )
        return sorted(
            (row["start"], row["end"], row["n"]) for row in collect_rows(merged_df)
        )

    sum_expr = F.sum("n").alias("n")
    initial_intervals = [(0, 0), (30, 30), (61, 200), (70, 71), (230, 230)]
    assert collect_merged(initial_intervals) == [
        (minute(0), minute(30), 2),
        (minute(61), minute(230), 3),
    ]
    assert collect_merged([*initial_intervals, (45, 45)]) == [
        (minute(0), minute(230), 6)
    ]


def test_not_followed_within_uses_inclusive_bounds(spark):
    rng = random.Random(2)
    events = [(key, offset) for key in range(3) for offset in range(0, 600, 10)]
    followups = [(rng.randrange(2), 10 * rng.randrange(60)) for _ in range(8)]
    events_df, followups_df = (
        literal_frame(
            spark,
            [(key, minute(offset)) for key, offset in rows],
            "key int, at timestamp",
        )
        for rows in (events, followups)
    )
    expected = [
        (key, minute(offset))
        for key, offset in events
        if not any(
            key == other_key and offset <= other_offset <= offset + 60
            for other_key, other_offset in followups
        )
    ]
    actual_df = not_followed_within(
        events_df, followups_df, ["key"], "at", timedelta(hours=1)
    )
    assert collect_row_counts(actual_df) == Counter(expected)


def test_count_following_counts_distinct_ids_in_window(spark):
    rng, hour = random.Random(8), timedelta(hours=1)

    def sample_timestamp():
        return minute(10 * rng.randrange(60)) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )

    events = [(rng.randrange(3), sample_timestamp()) for _ in range(400)]
    followups = [
        (rng.choice([0, 0, 0, 1]), sample_timestamp(), rng.randrange(12))
        for _ in range(90)
    ]
    expected = []
    for key, ts in set(events):
        matches = [
            row for row in followups if row[0] == key and ts <= row[1] <= ts + hour
        ]
        first_ts = min((followup_ts for _, followup_ts, _ in matches), default=None)
        expected.append(
            (key, ts, len({entity_id for *_, entity_id in matches}), first_ts)
        )

    events_df = literal_frame(spark, events, "key int, at timestamp")
    followups_df = literal_frame(spark, followups * 2, "key int, at timestamp, who int")
    assert collect_row_counts(
        count_following(events_df, followups_df, "key", "at", hour, "who")
    ) == Counter(expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(-20, 100), 120)
    edges = [*pairwise(path_nodes), *[(300, leaf) for leaf in range(200, 250)]]
    edges += [(401, 402), (402, 403), (403, 401), (402, 401), (500, 500)]
    actual_df = graph.connected_components(
        literal_frame(spark, edges, "src bigint, dst bigint")
    )
    expected = [(node, -20) for node in range(-19, 100)] + [(402, 401), (403, 401)]
    assert collect_row_counts(actual_df) == Counter(
        expected + [(node, 200) for node in [*range(201, 250), 300]]
    )


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    nodes = [-1, 0, 1, 2, 3]
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (-1, 0, 1)]
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 0.2)
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / 5
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {node: 0.03 + 0.85 * amount for node, amount in contributions.items()}

    actual_df = graph.page_rank(
        literal_frame(spark, [[node] for node in nodes], "node bigint"),
        literal_frame(spark, edges, "src bigint, dst bigint, weight bigint"),
        iterations=7,
        damping=0.85,
    )
    assert dict(actual_df.collect()) == pytest.approx(scores, abs=1e-14)


@pytest.mark.parametrize(("small_baskets", "catalog"), [(25, 9), (200, 24)])
def test_frequent_itemsets_count_large_baskets_without_enumerating_subsets(
    spark, small_baskets, catalog
):
    rng = random.Random(4)
    baskets = [
        set(rng.sample(range(catalog), rng.randint(1, 6))) for _ in range(small_baskets)
    ]
    baskets += [set(range(3000)), set(range(2, 3000))]
    # Add single-item baskets so that every item in the large baskets meets the minimum support.
    baskets += [{item} for item in range(catalog, 3000)]
    num_baskets = len(baskets)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    def count_support(*items):
        return sum(basket.issuperset(items) for basket in baskets)

    expected = {
        items: (
            count,
            pytest.approx(
                count
                / num_baskets
                / prod(count_support(item) / num_baskets for item in items)
            ),
        )
        for size in (2, 3, 4)
        for items in combinations(range(catalog), size)
        if (count := count_support(*items)) >= 3
    }
    df = literal_frame(spark, rows + rows[:20], "basket int, item int")
    actual = find_frequent_itemsets(df, min_support=3, max_size=4).collect()
    assert {tuple(items): (count, lift) for items, count, lift in actual} == expected
    assert len(actual) == len(expected)


def test_row_counts_include_empty_tables(spark):
    counts_df = count_table_rows(
        spark, {"none": spark.range(0), "some": spark.range(3)}
    )
    assert dict(counts_df.collect()) == {"none": 0, "some": 3}
