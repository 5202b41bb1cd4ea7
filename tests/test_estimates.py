"""Test estimates against exact counts, and Markov chain attribution against a direct simulation."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import groupby, pairwise

import pytest

from tests.compare import collect_rows, select
from tillhouse.audit import profiling
from tillhouse.lake import Lake
from tillhouse.reports import marketing, sales, web
from tillhouse.sources.schemas import RAW_TABLES


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_active_customers(spark, data_dir):
    lake = Lake(spark)
    actual = collect_rows(
        web.approx_active_customers(spark, data_dir, lake.root).orderBy("event_date")
    )
    exact = select(
        data_dir,
        """WITH events AS (SELECT *, event_ts::DATE AS day FROM silver_web_events)
           SELECT event_date, count(*) FILTER (day = event_date) AS event_count,
               count(DISTINCT session_id) FILTER (day = event_date) AS sessions_1d,
               count(DISTINCT customer_id) FILTER (day = event_date) AS customers_1d,
               count(DISTINCT customer_id) FILTER (day > event_date - 7) AS customers_7d,
               count(DISTINCT customer_id) AS customers_30d
           FROM (SELECT DISTINCT day AS event_date FROM events)
           JOIN events ON day BETWEEN event_date - 29 AND event_date
           GROUP BY ALL ORDER BY ALL""",
    )
    approx_columns = ("sessions_1d", "customers_1d", "customers_7d", "customers_30d")
    assert actual == [
        row | {name: approx_count(row[name]) for name in approx_columns}
        for row in exact
    ]

    daily_df = web.activity_store(lake).read("daily_activity")
    summary = web.summarize_activity(
        daily_df, date(2026, 7, 9), date(2026, 8, 31)
    ).first()
    [exact] = select(
        data_dir,
        "SELECT count(DISTINCT session_id) AS n FROM silver_web_events "
        "WHERE event_ts::DATE BETWEEN '2026-07-09' AND '2026-08-31'",
    )
    assert summary.sessions == approx_count(exact["n"])


def test_order_value_quantiles(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT city, list(order_amount ORDER BY order_amount) AS amounts
           FROM (SELECT unnest([coalesce(city, '(unknown)'), '(all)']) AS city, order_amount
                 FROM stg_orders JOIN silver_customers USING (customer_id)
                 WHERE status <> 'Cancelled')
           GROUP BY city""",
    )
    amounts_by_city = {row["city"]: row["amounts"] for row in exact}
    actual = sales.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.city: row.order_count for row in actual} == {
        c: len(a) for c, a in amounts_by_city.items()
    }
    for city, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts_by_city[city], estimate) + 1
            max_rank = bisect_right(amounts_by_city[city], estimate)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_keys(spark, data_dir):
    actual = profiling.approx_hot_keys(spark, data_dir).collect()
    for field in profiling.HOT_KEY_FIELDS:
        query = f"SELECT {field}::VARCHAR, count(*) FROM parsed_web_events GROUP BY ALL"
        exact = dict(tuple(row.values()) for row in select(data_dir, query))
        total = sum(exact.values())
        exact.pop(None)
        hot_keys = {row.field_value: row for row in actual if row.field_name == field}
        assert {
            value for value, count in exact.items() if count >= 0.01 * total
        } <= set(hot_keys)
        for value, row in hot_keys.items():
            assert row.total_rows == total
            assert (
                exact[value] >= 0.005 * total >= abs(row.estimated_rows - exact[value])
            )


def test_column_profile(spark, data_dir):
    actual = profiling.approx_column_profile(spark, data_dir).collect()
    assert len(actual) == sum(map(len, RAW_TABLES.values()))
    for table, column, *metrics, estimate in actual:
        is_string = RAW_TABLES[table][column].dataType.simpleString() == "string"
        blank_count_sql = f"count(*) FILTER (trim({column}, ' ') = '')"
        max_length_sql = f"max(length({column}))"
        [exact] = select(
            data_dir,
            f"""SELECT count(*), count(*) - count({column}), {blank_count_sql if is_string else 'NULL'} AS b,
                {max_length_sql if is_string else 'NULL'} AS l, count(DISTINCT {column}) FROM {table}""",
        )
        *exact_metrics, distinct_count = exact.values()
        assert (metrics, estimate) == (exact_metrics, approx_count(distinct_count))


def test_channel_removal_effect(spark, data_dir):
    sessions = select(
        data_dir,
        "FROM session_attribution WHERE customer_id IS NOT NULL AND session_start IS NOT NULL "
        "ORDER BY customer_id, session_start, session_id",
    )
    journeys = []
    for _, customer_sessions in groupby(
        sessions, key=lambda session: session["customer_id"]
    ):
        path = []
        for session in customer_sessions:
            path.append(session["channel"])
            if session["reached_purchase"]:
                journeys.append(["Start", *path, "Won"])
                path = []
        journeys += [["Start", *path, "Lost"]] if path else []
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    outgoing_counts = Counter(state for journey in journeys for state in journey[:-1])

    def compute_conversion_probability(removed_channel=None):
        probabilities = Counter(Won=1.0)
        for _ in range(2000):
            updated = Counter(Won=1.0)
            for (source, target), count in transition_counts.items():
                updated[source] += (
                    0
                    if source == removed_channel
                    else count / outgoing_counts[source] * probabilities[target]
                )
            probabilities = updated
        return probabilities["Start"]

    baseline = compute_conversion_probability()
    probability_after_removal = {
        channel: compute_conversion_probability(channel)
        for channel in outgoing_counts
        if channel != "Start"
    }
    removal_effects = {
        channel: 1 - probability / baseline
        for channel, probability in probability_after_removal.items()
    }
    expected = {
        channel: pytest.approx(
            [
                sum(channel in journey for journey in journeys),
                baseline,
                probability_after_removal[channel],
            ]
            + [effect, effect / sum(removal_effects.values())]
        )
        for channel, effect in removal_effects.items()
    }
    actual = marketing.channel_removal_effect(spark, data_dir).collect()
    assert {channel: values for channel, *values in actual} == expected
