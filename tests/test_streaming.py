"""Multi-batch streaming tests covering restarts, late events and duplicates."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql_definition
from tests.shops import INGEST_DATES, make_click_event, write_extracts
from tillhouse.lake import Lake, open_shop
from tillhouse.streaming import orders, web


def constant_feed_factory(feed):
    return lambda shop: feed


# Maps the SQL definition of each job's main table to (feed factory, table name).
STREAMS = {
    "stream_web_events": (constant_feed_factory(web.WEB_EVENTS), "events"),
    "stream_web_sessions": (web.sessions_feed, "sessions"),
    "stream_hourly_traffic": (constant_feed_factory(web.HOURLY_TRAFFIC), "traffic"),
    "stream_visits": (constant_feed_factory(web.VISITS), "visits"),
    "stream_order_upserts": (constant_feed_factory(orders.ORDER_UPSERTS), "orders"),
    "stream_order_totals": (orders.order_totals_feed, "totals"),
    "stream_order_payment_match": (
        constant_feed_factory(orders.PAYMENT_MATCHES),
        "matches",
    ),
}


def test_long_running_session_rewrites_only_affected_visit_partitions(spark, tmp_path):
    def make_kiosk_event(ingest_date, ts):
        return make_click_event(ingest_date, ts, "kiosk", event_ts=f"2026-{ts}:00.000Z")

    first_batch = [
        make_kiosk_event(INGEST_DATES[0], ts)
        for ts in ("06-01T10:00", "07-05T23:50", "08-03T10:00")
    ]
    second_batch = [
        make_kiosk_event(INGEST_DATES[1], ts) for ts in ("07-06T00:20", "09-01T10:00")
    ]
    data_dir = write_extracts(tmp_path, raw_clickstream=first_batch + second_batch)
    source = open_shop(spark, data_dir)
    lake = Lake(spark)
    files = []
    for ingest_date in INGEST_DATES[:2]:
        visits_df = web.VISITS.backfill(
            lake, source.as_of(ingest_date), deliveries=1
        ).read("visits")
        files.append(set(visits_df.inputFiles()))
    assert [Path(file).parent.name for file in files[0] - files[1]] == ["week=20260629"]
    assert_matches_sql_definition(visits_df, "stream_visits", data_dir)


@pytest.mark.parametrize(
    ("feed", "table", "definition"),
    [
        (web.HOURLY_TRAFFIC, "traffic", "stream_hourly_traffic"),
        (web.VISITS, "visits", "stream_visits"),
        (orders.PAYMENT_MATCHES, "matches", "stream_order_payment_match"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_handles_out_of_order_batches(spark, awkward_dir, feed, table, definition):
    source = open_shop(spark, awkward_dir)
    lake = Lake(spark)
    for batches in (source.since(INGEST_DATES[2]), source.as_of(INGEST_DATES[1])):
        store = feed.backfill(lake, batches, deliveries=1)
    assert_matches_sql_definition(store.read(table), definition, awkward_dir)


def test_running_stream_processes_new_batches(spark, awkward_dir):
    source = open_shop(spark, awkward_dir)
    lake = Lake(spark)

    def ingest_batch(ingest_date):
        lake.bronze.write_nights(
            "raw_orders", source.as_of(ingest_date).since(ingest_date).raw("raw_orders")
        )

    ingest_batch(INGEST_DATES[0])
    query = orders.ORDER_UPSERTS.start(lake, every=timedelta(seconds=0.5))
    try:
        for ingest_date in INGEST_DATES[1:3]:
            ingest_batch(ingest_date)
            query.processAllAvailable()
            orders_df = orders.ORDER_UPSERTS.tables(lake).read("orders")
            assert_matches_sql_definition(
                orders_df, "silver_orders", awkward_dir, ingest_date
            )
    finally:
        query.stop()


def test_sessions_match_sql_definition_after_each_batch(spark, tmp_path):
    day1, day2, day3 = INGEST_DATES[:3]
    data_dir = write_extracts(
        tmp_path,
        raw_clickstream=[
            make_click_event(day1, "a", "human", event_ts=5000, event_type="page_view"),
            make_click_event(day1, "b", "exposed later", event_type="purchase"),
            make_click_event(day1, "c", " "),
            make_click_event(day2, "d", "human", event_ts=1000, event_type="checkout"),
            make_click_event(
                day2, "a", "human", user_agent="a bot, but only in a repeat"
            ),
            make_click_event(day2, "c", "human"),
            make_click_event(
                day2, "e", "exposed later", user_agent="Spider", product_id=99
            ),
            make_click_event(day3, "f", "exposed later"),
        ],
    )
    source = open_shop(spark, data_dir)
    lake = Lake(spark)
    feed = web.sessions_feed(source)
    for ingest_date, expected_count in [(day1, 2), (day2, 1), (day3, 1)]:
        sessions_df = feed.backfill(lake, source.as_of(ingest_date), deliveries=1).read(
            "sessions"
        )
        assert sessions_df.count() == expected_count
        assert_matches_sql_definition(
            sessions_df, "fact_web_sessions", data_dir, ingest_date
        )
