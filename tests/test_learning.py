"""Models: accuracy on held-out rows, and no leak of the answers into the scores."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import connect, collect_rows, select
from tests.shops import INGEST_DATES, parse_utc, write_extracts
from tillhouse import pinned
from tillhouse.learning import (
    forecast,
    marketing_mix,
    recommendations,
    segments,
    sessions,
)
from tillhouse.models.rules import CHANNELS
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.schemas import INPUT_SCHEMAS

# Each classifier with the rows and labels it must score, and the least area under the ROC curve.
CLASSIFIERS = {
    pinned.session_purchase_model: (
        "SELECT session_id, reached_purchase FROM fact_web_sessions "
        "WHERE session_date >= '2026-08-15'",
        0.80,
    ),
    pinned.bot_behaviour_model: (
        "SELECT session_id, (session_id IN (SELECT session_id FROM bot_sessions))::INT "
        "FROM session_events GROUP BY session_id HAVING min(ingest_date) >= '2026-09-01'",
        0.85,
    ),
    pinned.order_return_model: (
        "SELECT order_id, (status = 'Returned')::INT FROM stg_orders "
        "WHERE status IN ('Delivered', 'Returned') AND order_date >= '2026-05-01'",
        0.60,
    ),
    pinned.repeat_purchase_model: (
        "SELECT customer_id, bool_or(order_date BETWEEN '2026-06-01' AND '2026-08-29')::INT "
        "FROM stg_orders WHERE status <> 'Cancelled' "
        "GROUP BY customer_id HAVING min(order_date) < '2026-06-01'",
        0.72,
    ),
}


def copy_extracts_with_overrides(data_dir, folder, **replacements):
    """A copy of the extracts in which some tables are replaced by queries on the originals."""
    database = connect(data_dir)
    for table in INPUT_SCHEMAS:
        query = replacements.get(table, f"FROM {table}")
        database.sql(query).write_parquet(f"{folder}/{table}.parquet")
    return str(folder)


def area_under_roc(scored):
    positives, rows = scored.label.sum(), len(scored)
    rank_sum = scored.score.rank()[scored.label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (rows - positives)
    )


@pytest.mark.parametrize("model", CLASSIFIERS, ids=lambda model: model.__name__)
def test_classifiers_score_every_later_row_accurately(spark, large_dir, model):
    labels, least_area = CLASSIFIERS[model]
    scored = model(spark, large_dir).toArrow().to_pandas()
    expected = sorted(tuple(row.values()) for row in select(large_dir, labels))
    assert sorted(zip(scored.iloc[:, 0], scored.label)) == expected
    assert scored.score.between(0, 1).all()
    assert area_under_roc(scored) >= least_area


LABEL_LEAKAGE_OVERRIDES = {
    pinned.session_purchase_model: {
        "raw_clickstream": """SELECT * REPLACE (if(ingest_date < '2026-09-02', value,
            regexp_replace(value, '(?i)purchase|checkout|add_to_cart', 'other')) AS value)
            FROM raw_clickstream"""
    },
    pinned.bot_behaviour_model: {
        "raw_clickstream": """SELECT * REPLACE (if(first_night < '2026-09-01', value,
            regexp_replace(value, '(?i)bot|crawler|spider|python', 'x', 'g')) AS value)
            FROM (SELECT *, min(ingest_date) OVER (PARTITION BY
                      regexp_extract(value, '"session_id": *("[^"]*")', 1)) AS first_night
                  FROM raw_clickstream)"""
    },
    pinned.order_return_model: {
        "raw_orders": """SELECT * REPLACE (if(order_date < '2026-05-01', status,
            regexp_replace(status, '(?i)returned', 'Delivered')) AS status) FROM raw_orders"""
    },
    pinned.repeat_purchase_model: {
        "raw_orders": "FROM raw_orders WHERE order_date < '2026-06-01'"
    },
    pinned.revenue_forecast: {
        "raw_orders": "FROM raw_orders WHERE order_date < '2026-08-01'"
    },
}


@pytest.mark.parametrize(
    "model", LABEL_LEAKAGE_OVERRIDES, ids=lambda model: model.__name__
)
def test_predictions_stay_when_the_answers_change(spark, sample_dir, tmp_path, model):
    def run(data_dir):
        rows = sorted(model(spark, data_dir).collect())
        return [row[-2] for row in rows], [row[-1] for row in rows]

    answers, predictions = run(sample_dir)
    other_answers, other_predictions = run(
        copy_extracts_with_overrides(
            sample_dir, tmp_path, **LABEL_LEAKAGE_OVERRIDES[model]
        )
    )
    assert other_answers != answers
    assert other_predictions == pytest.approx(predictions, abs=1e-9)


def test_a_classifier_without_training_rows_still_scores(spark, awkward_dir):
    scored = sessions.bot_behaviour_model(
        spark, awkward_dir, cutoff=date(2000, 1, 1)
    ).collect()
    assert scored and all(row.score == pytest.approx(0.5) for row in scored)


def test_segments_are_tight_and_numbered_by_falling_revenue(spark, large_dir):
    buyers = segments.customer_segments(spark, large_dir).toArrow().to_pandas()
    points = np.log1p(buyers[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    means = points.groupby(buyers.segment).mean()
    distances = ((points.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)

    assert len(buyers) == len(select(large_dir, "FROM customer_value"))
    assert list(means.index) == [1, 2, 3, 4, 5]
    assert (
        buyers.gross_revenue.astype(float)
        .groupby(buyers.segment)
        .mean()
        .is_monotonic_decreasing
    )
    assert (distances.argmin(axis=1) + 1 == buyers.segment).mean() >= 0.95
    assert (
        distances[buyers.index, buyers.segment - 1].sum()
        <= 0.30 * (points**2).sum().sum()
    )


@pytest.mark.parametrize(
    "revenues", [[7], [-5, 0, 9], [1, 1000000, 1000001, 1000002, 1000003]]
)
def test_every_distinct_point_gets_a_segment_if_there_are_few(spark, revenues):
    rows = [(3, 1, Decimal(revenue)) for revenue in [*revenues, *revenues[:1] * 50]]
    buyers = literal_frame(
        spark, rows, "recency_days int, order_count int, gross_revenue decimal"
    )
    assigned = segments.with_segment(buyers, segments.fit_segments(buyers, 5))
    distinct = sorted({max(revenue, 0) for revenue in revenues}, reverse=True)
    found = {(row.gross_revenue, row.segment) for row in assigned.collect()}
    assert found == {
        (revenue, distinct.index(max(revenue, 0)) + 1) for revenue in revenues
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_recommendations_equal_scoring_the_whole_catalog(spark):
    dice = random.Random(5)
    chains = [
        dice.sample(range(dice.choice([6, 40])), dice.randint(1, 6)) for _ in range(30)
    ]
    chains += [list(range(40)), list(range(38))]
    # Product 100 has 70 weak links, and its last buyer has bought all but a few of their products.
    chains += [
        *[[100, item] for item in range(101, 171)],
        [100],
        [*range(101, 168), 100],
    ]
    lines = [
        (who, item, at)
        for who, chain in enumerate(chains)
        for at, item in enumerate(chain)
    ]
    sales = literal_frame(
        spark, lines, "customer_id int, product_id int, order_item_id int"
    )

    links = defaultdict(Counter)
    for one, other in (pair for chain in chains for pair in pairwise(chain)):
        links[one][other] += 1
        links[other][one] += 1
    buyers = Counter(item for _, item, _ in lines)

    def score(chain, item):
        strengths = [links[own][item] / (links[own].total() + 10) for own in chain]
        return max(strengths) + buyers[item] / len(lines)

    expected = []
    for who, chain in enumerate(chains):
        ranked = sorted(
            (-score(chain, item), item) for item in set(buyers) - set(chain)
        )
        expected += [
            (who, place, item) for place, (_, item) in enumerate(ranked[:4], start=1)
        ]
    found = recommendations.recommend(sales, size=4).drop("score").collect()
    assert sorted(map(tuple, found)) == expected


def test_recommendations_beat_the_bestseller_list(spark, large_dir):
    bought = defaultdict(set)
    later = defaultdict(set)
    listed = defaultdict(set)
    for sale in select(large_dir, "FROM billable_sales"):
        period = bought if sale["order_date"] < date(2026, 6, 1) else later
        period[sale["customer_id"]].add(sale["product_id"])
    for row in collect_rows(pinned.product_recommendations(spark, large_dir)):
        listed[row["customer_id"]].add(row["product_id"])
    buyers = Counter(item for items in bought.values() for item in items)
    bestsellers = sorted(buyers, key=lambda item: (-buyers[item], item))

    assert set(listed) == set(bought)
    hits = popular_hits = 0
    for customer, items in bought.items():
        assert len(listed[customer] - items) == 10
        hits += bool(listed[customer] & later[customer])
        popular = [
            item for item in bestsellers[: len(items) + 10] if item not in items
        ][:10]
        popular_hits += bool(set(popular) & later[customer])
    assert hits > popular_hits


def test_all_history_counts_in_a_forecast_but_a_stray_date_does_not_tilt_it(spark):
    def predicted(*more):
        days = [
            (date(2024, 1, 1) + timedelta(n), 100 + n % 7 + n % 5) for n in range(120)
        ]
        rows = [("Books", day, Decimal(amount)) for day, amount in [*days, *more]]
        daily = literal_frame(
            spark, rows, "category string, date_day date, gross_revenue decimal"
        )
        return sum(
            row.forecast
            for row in forecast.forecast(daily, date(2024, 4, 30), 7).collect()
        )

    leaner_year = [(date(2023, 1, 1) + timedelta(n), 20 + n // 5) for n in range(365)]
    assert predicted((date(2014, 3, 1), 5)) == pytest.approx(predicted(), rel=0.001)
    assert predicted(*leaner_year) > 1.03 * predicted()


def test_the_marketing_mix_recovers_two_planted_channels_from_raw_tables(
    spark, tmp_path
):
    dice = np.random.default_rng(6)
    steps = np.arange(1100)
    spend = dice.exponential(100, (1100, 5)).round(2) * dice.integers(0, 2, (1100, 5))
    spend[:, 4] = 0
    planted = {1: (0.8, 2, 4000), 2: (0.2, 1, 2500)}
    caused = {}
    for channel, (decay, half_point, most) in planted.items():
        stock = (1 - decay) * np.convolve(spend[:, channel], decay**steps)[:1100]
        caused[channel] = most * stock / (stock + half_point * spend[:, channel].mean())
    revenue = (
        sum(caused.values())
        + 900
        + steps
        + 300 * (steps % 7 == 5)
        + dice.normal(0, 9, 1100)
    )

    # The days run from 2023 into autumn 2026. The last five are a sale, and one date has strayed.
    days = [date(2023, 10, 1) + timedelta(n) for n in range(1100)]
    at = parse_utc("2026-01-01T00:00")
    night = INGEST_DATES[0]
    sales = [
        *zip(days, revenue),
        *[(day, 9000) for day in days[-5:] * 9],
        (date(2014, 1, 1), 50),
    ]
    sales = [
        (number, day, Decimal(f"{amount:.2f}"))
        for number, (day, amount) in enumerate(sales)
    ]
    data_dir = write_extracts(
        tmp_path,
        raw_customers=[(1, "A", "a@mail.example", "Pune", night, at, night)],
        raw_orders=[
            (n, 1, day, "Delivered", amount, at, at, night) for n, day, amount in sales
        ],
        raw_order_items=[(n, n, 1, 1, amount, at, night) for n, _, amount in sales],
        raw_marketing_spend=[
            (str(day), "always on", channel, None, f"{amount:.2f}", night)
            for day, amounts in zip(days, spend)
            for channel, amount in zip(CHANNELS.values, amounts)
        ],
    )

    model = marketing_mix.marketing_mix_model(spark, data_dir)
    effects = {row.channel: row for row in model.collect()}
    for channel, (decay, half_point, _) in planted.items():
        found, total = effects.pop(CHANNELS.values[channel]), caused[channel].sum()
        assert found.carry_over == decay
        assert float(found.spend) == pytest.approx(spend[:, channel].sum())
        assert found.half_effect_spend == pytest.approx(
            half_point * spend[:, channel].mean(), 0.01
        )
        assert found.attributed_revenue == pytest.approx(total, rel=0.02)
        assert 0 < found.marginal_return < found.return_on_spend
        assert found.held_out_r_squared > 0.99
        assert (
            abs(found.attributed_revenue - total)
            < 4 * found.standard_error
            < 0.04 * total
        )
    assert all(0 <= row.attributed_revenue < 0.01 * total for row in effects.values())


def test_tasks_share_the_curves_of_a_channel_and_the_first_best_wins(spark):
    judged = spark.sparkContext.accumulator(0)
    shares = spark.sparkContext.accumulator(0)

    def judge(responses):
        judged.add(responses.shape[1])
        shares.add(1)
        return responses[0].clip(max=200)

    search = marketing_mix.SparkSearch(spark, lambda curves: np.array([curves], float))
    assert search.best(judge) == 200
    assert (judged.value, shares.value) == (340, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_the_shop_is_fitted_without_a_single_group_to_the_same_effects(
    spark, shop, request, monkeypatch, capsys
):
    data_dir = request.getfixturevalue(shop)
    shared = marketing_mix.marketing_mix_model(spark, data_dir)
    shared.explain()
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out

    monkeypatch.setattr(marketing_mix, "fit_one_market", marketing_mix.fit_many_markets)
    in_one_task = sorted(marketing_mix.marketing_mix_model(spark, data_dir).collect())
    assert any(row.attributed_revenue for row in in_one_task)
    for row, expected in zip(sorted(shared.collect()), in_one_task, strict=True):
        assert (row.channel, row.spend) == (expected.channel, expected.spend)
        np.testing.assert_allclose(*np.array([row[2:], expected[2:]], float), rtol=1e-9)


def test_each_market_gets_its_own_model_that_predicts_held_out_weeks(spark, sample_dir):
    effects = marketing_mix.market_mix_models(spark, sample_dir).toArrow().to_pandas()
    spend = select(
        sample_dir,
        "SELECT market_id, channel, sum(spend_amount) AS spend "
        "FROM (SELECT DISTINCT * FROM market_spend) GROUP BY ALL ORDER BY ALL",
    )
    assert (
        effects.sort_values(["market_id", "channel"])[list(spend[0])].to_dict("records")
        == spend
    )
    assert effects.held_out_r_squared.median() > 0.85
    assert effects.groupby("market_id").carry_over.nunique().min() > 1
    assert (effects.marginal_return <= effects.return_on_spend).all()
