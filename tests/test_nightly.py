"""Tests for the lake layers across incremental nightly loads, restarts and reruns."""

import csv
import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.compare import assert_matches_sql_definition, collect_rows, select
from tests.shops import (
    INGEST_DATES,
    EMPTY_BATCH_DATE,
    make_click_event,
    parse_utc,
    write_extracts,
)
from tillhouse.audit.drift import source_lake_diff
from tillhouse.audit.quality import dq_report
from tillhouse.audit.totals import totals_manifest
from tillhouse.functions.text import Vocabulary
from tillhouse.lake import PRODUCTION_TARGET, Lake, open_shop
from tillhouse.models.rules import CALENDAR_START
from tillhouse.operators.frames import literal_frame
from tillhouse.plans import drills, gold, sales_refresh, silver
from tillhouse.plans.backlog import add_to_log
from tillhouse.shop import Shop
from tillhouse.sources.schemas import CLICKSTREAM, SNAPSHOT_TABLES

BEFORE_LAST, LAST = INGEST_DATES[-2:]
SILVER_TABLES = (*silver.TABLES, "dropped_web_events")


def size(data_dir, table, as_of_date=None):
    return select(data_dir, f"SELECT count(*) AS n FROM {table}", as_of_date)[0]["n"]


def assert_tables_match_sql_definitions(store, tables, data_dir, as_of_date=None):
    for table in tables:
        assert_matches_sql_definition(store.read(table), table, data_dir, as_of_date)


def make_shop_with_batches(
    spark, output_dir, customer_ingest_dates, click_ingest_dates
):
    # Synthetic customer record.
    customer = None, "C", "c@mail.example", "Pune", LAST, parse_utc("2026-01-01T00:00")
    data_dir = write_extracts(
        output_dir,
        raw_customers=[
            (*customer, ingest_date) for ingest_date in customer_ingest_dates
        ],
        raw_clickstream=[
            make_click_event(ingest_date, "a") for ingest_date in click_ingest_dates
        ],
    )
    return open_shop(spark, data_dir)


@pytest.mark.parametrize(
    ("customer_nights", "click_nights", "last"),
    [
        ([LAST, LAST], [BEFORE_LAST], LAST),
        (INGEST_DATES[:2], INGEST_DATES, LAST),
        ([], [BEFORE_LAST], BEFORE_LAST),
        ([BEFORE_LAST], [], BEFORE_LAST),
        ([], [], CALENDAR_START),
    ],
)
def test_latest_ingest_date_can_come_from_any_table(
    spark, tmp_path, customer_nights, click_nights, last
):
    assert (
        make_shop_with_batches(
            spark, tmp_path, customer_nights, click_nights
        ).last_night()
        == last
    )


def test_null_ingest_date_raises(spark, tmp_path):
    with pytest.raises(TypeError):
        make_shop_with_batches(
            spark, tmp_path, [LAST], [BEFORE_LAST, None]
        ).last_night()


def test_silver_is_correct_after_each_batch_including_empty_batch(spark, awkward_dir):
    lake = Lake(spark)
    report_df = silver.silver_build(spark, awkward_dir, lake.root, INGEST_DATES[0])
    assert_matches_sql_definition(
        report_df, "silver_totals", awkward_dir, INGEST_DATES[0]
    )
    for ingest_date in INGEST_DATES[1:]:
        old_versions = lake.silver.snapshot().versions
        silver.build_silver(lake, ingest_date)
        assert_tables_match_sql_definitions(
            lake.silver, SILVER_TABLES, awkward_dir, ingest_date
        )
        new_versions = lake.silver.snapshot().versions
        unchanged = {
            table
            for table in SILVER_TABLES
            if new_versions[table] == old_versions[table]
        }
        assert unchanged == set(
            silver.SEQUENTIAL_TABLES if ingest_date == EMPTY_BATCH_DATE else ()
        )
    with pytest.raises(ValueError, match="replay"):
        silver.build_silver(lake, EMPTY_BATCH_DATE)


def test_incremental_load_skips_older_clickstream_and_snapshot_partitions(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    silver.silver_build(spark, awkward_dir, lake.root, BEFORE_LAST)
    for table in (CLICKSTREAM, *SNAPSHOT_TABLES):
        for file in Path(lake.bronze.location(table)).rglob("*.parquet"):
            if file.parent.name != f"ingest_date={LAST}":
                file.write_text("damage made up for the test")
    silver.build_silver(lake, LAST)
    assert_tables_match_sql_definitions(lake.silver, SILVER_TABLES, awkward_dir)


def test_rebuild_applies_changed_rules_to_stored_rows(spark, awkward_dir, monkeypatch):
    lake = Lake(spark)
    with monkeypatch.context() as old_rules:
        old_rules.setattr("tillhouse.models.rules.STATUSES", Vocabulary(("Placed",)))
        old_rules.setattr("tillhouse.models.clickstream.BOT_WORDS", ("spider",))
        silver.silver_build(spark, awkward_dir, lake.root, LAST)
    assert lake.silver.read("silver_orders").filter("status = 'Delivered'").isEmpty()

    silver.silver_rebuild(spark, lake.root)
    assert_tables_match_sql_definitions(lake.silver, SILVER_TABLES, awkward_dir)
    assert lake.silver.notes() == dict.fromkeys(silver.TABLES, str(LAST))


def test_later_batch_removes_bot_sessions_and_restores_events_of_late_products(
    spark, tmp_path
):
    day1, day2, day3 = INGEST_DATES[:3]
    data_dir = write_extracts(
        tmp_path,
        raw_products=[
            (7, "P", "Books", Decimal(1), parse_utc("2026-01-01T00:00"), day2)
        ],
        raw_clickstream=[
            make_click_event(day1, "a", "exposed later"),
            make_click_event(day1, "b", "early bird", product_id=7),
            make_click_event(
                day2, "c", "exposed later", user_agent="Spider", product_id=99
            ),
            make_click_event(
                day2, "b", "early bird", user_agent="a bot, but only in a repeat"
            ),
            make_click_event(day3, "d", "exposed later"),
        ],
    )
    store = Lake(spark).silver
    for ingest_date, expected_id in [(day1, "a"), (day2, "b"), (day3, "b")]:
        silver.update_table(
            store, open_shop(spark, data_dir), "silver_web_events", ingest_date
        )
        assert [row.event_id for row in store.read("silver_web_events").collect()] == [
            expected_id
        ]
        assert_tables_match_sql_definitions(
            store, ["dropped_web_events"], data_dir, ingest_date
        )


def test_incremental_load_rewrites_only_event_partitions_with_deletes(spark, tmp_path):
    day1, day2, day3 = INGEST_DATES[:3]
    data_dir = write_extracts(
        tmp_path,
        raw_products=[
            (7, "P", "Books", Decimal(1), parse_utc("2026-01-01T00:00"), day3)
        ],
        raw_clickstream=[
            *[
                make_click_event(day1, "a", "human"),
                make_click_event(day1, "b", "human", product_id=7),
            ],
            *[
                make_click_event(day2, "c", "human"),
                make_click_event(day2, "d", "exposed later"),
            ],
            *[
                make_click_event(day3, "e", "exposed later", user_agent="Spider"),
                ("[]", "f", day1),
            ],
        ],
    )
    store, files = Lake(spark).silver, []
    for ingest_date in (day2, day3):
        silver.update_table(
            store, open_shop(spark, data_dir), "silver_web_events", ingest_date
        )
        dfs = map(store.read, ["silver_web_events", "web_events_quarantine"])
        files.append({file for df in dfs for file in df.inputFiles()})
    assert {Path(file).parent.name for file in files[0] - files[1]} == {
        "night=20260901"
    }
    assert_tables_match_sql_definitions(store, store.tables(), data_dir)


def test_malformed_json_is_quarantined_but_type_mismatch_is_not(spark, tmp_path):
    # Synthetic malformed JSON lines.
    malformed = [
        r'{"event_id":"a","device":"x\q,"session_id":"s"}',
        r'{"event_id":"b","device":"x\q}',
    ]
    lines = [
        *[(line, "f", LAST) for line in malformed],
        make_click_event(LAST, "c", customer_id="seven"),
    ]
    shop = open_shop(spark, write_extracts(tmp_path, raw_clickstream=lines))
    assert (
        sorted(row.value for row in shop.web_events_quarantine.collect()) == malformed
    )
    assert [row[:3] for row in shop.parsed_web_events.collect()] == [("c", "s", None)]


def test_rerun_discards_rows_from_replaced_batch(spark, tmp_path):
    store = Lake(spark).silver
    tables = ["silver_web_events", "web_events_quarantine"]
    # The malformed lines are synthetic.
    attempts = [
        [make_click_event(LAST, "b", user_agent="bot"), ("{cut", "f", LAST)],
        [
            make_click_event(LAST, "b"),
            make_click_event(LAST, "a", "repeat"),
            ("", "f", LAST),
        ],
    ]
    for attempt, batch in enumerate(attempts):
        lines = [make_click_event(BEFORE_LAST, "a"), ("[]", "f", BEFORE_LAST), *batch]
        data_dir = write_extracts(tmp_path / str(attempt), raw_clickstream=lines)
        for table in tables:
            silver.update_table(store, open_shop(spark, data_dir), table, LAST)
        assert_tables_match_sql_definitions(store, tables, data_dir)


@pytest.mark.parametrize("catalog_too", [True, False])
def test_rerun_validates_events_against_latest_landed_catalog(
    spark, tmp_path, catalog_too
):
    lake = Lake(spark)
    all_tables = ["silver_web_events", "silver_products"]
    product = "P", "Books", Decimal(1), parse_utc("2026-01-01T00:00"), LAST
    lines = [
        make_click_event(LAST, "a", product_id=1),
        make_click_event(LAST, "b", product_id=2),
        make_click_event(LAST, "c"),
    ]
    for product_id, tables, expected_ids in [
        (1, all_tables, "ac"),
        (2, all_tables if catalog_too else all_tables[:1], "bc"),
    ]:
        batches = {
            "raw_products": [(product_id, *product), (None, *product)] * 2,
            CLICKSTREAM: lines,
        }
        source = open_shop(spark, write_extracts(tmp_path / str(product_id), **batches))
        for table in batches:
            lake.bronze.write_night(table, LAST, source.raw(table))
        silver.build_silver(lake, LAST, tables)
        events = lake.silver.read("silver_web_events").collect()
        assert sorted(row.event_id for row in events) == list(expected_ids)


def test_task_retries_do_not_duplicate_rows(spark, awkward_dir):
    @udf("boolean")
    def fail_on_first_attempt(ingest_date):
        if ingest_date == LAST and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return True

    source = open_shop(spark, awkward_dir)
    lake = Lake(spark)
    flaky_source = Shop(
        lambda table: source.raw(table).filter(fail_on_first_attempt("ingest_date"))
    )
    tables = ["silver_orders", "silver_web_events"]
    for table in tables:
        silver.update_table(lake.silver, flaky_source, table, LAST)
    assert_tables_match_sql_definitions(lake.silver, tables, awkward_dir)
    lake.bronze.write_nights("raw_orders", flaky_source.raw("raw_orders"))
    assert lake.bronze.read("raw_orders").count() == size(awkward_dir, "raw_orders")


def test_restart_drill_reports_row_counts_visible_to_readers(spark, awkward_dir):
    report_df = drills.nightly_restart(spark, awkward_dir)
    actual = {name: tuple(row_counts) for name, *row_counts in report_df.collect()}
    loaded_through = {"silver_orders": LAST}
    assert actual == {
        table: (
            size(awkward_dir, table, loaded_through.get(table, BEFORE_LAST)),
            size(awkward_dir, table),
        )
        for table in (*silver.SEQUENTIAL_TABLES, "fact_sales")
    }


def test_rerun_drill_fails_if_fingerprint_changes(spark, empty_dir, monkeypatch):
    fingerprints = iter([spark.range(1), spark.range(1, 2)])
    monkeypatch.setattr(drills, "run_night", lambda *_: True)
    monkeypatch.setattr(drills, "lake_fingerprint", lambda *_: next(fingerprints))
    with pytest.raises(drills.NotIdempotent):
        drills.nightly_rerun_proof(spark, empty_dir)


def test_single_table_jobs_log_their_own_rules_once(spark, awkward_dir):
    lake = Lake(spark)
    jobs = [
        silver.silver_customers,
        silver.silver_supplier_prices,
        silver.silver_marketing_spend,
    ]
    for job in [*jobs, jobs[0]]:
        job(spark, awkward_dir, lake.root)
    assert_tables_match_sql_definitions(lake.silver, ["dq_log"], awkward_dir)


def test_rerun_upserts_dq_log_rows_regardless_of_counts(spark):
    store = Lake(spark).silver
    schema = "run_date date, table_name string, rule string, rows_affected bigint"
    unrelated_rows = [(BEFORE_LAST, "t", "up", 1), (LAST, "u", "up", 2)]
    initial_rows = [
        (LAST, "t", "up", 3),
        (LAST, "t", "down", 4),
        (LAST, "t", "same", 5),
    ]
    rerun_rows = [(LAST, "t", "up", 9), (LAST, "t", "down", 0), (LAST, "t", "same", 5)]
    for entries in ([], unrelated_rows + initial_rows, rerun_rows, []):
        store.commit(
            add_to_log(store.snapshot(), literal_frame(spark, entries, schema))
        )
    assert sorted(map(tuple, store.read("dq_log").collect())) == sorted(
        unrelated_rows + rerun_rows
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_builds_sharing_events_respect_their_own_as_of_dates(
    spark, tmp_path, monkeypatch, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    product = "P", "Books", Decimal(1), parse_utc("2026-01-01T00:00")
    # All lines, including the malformed ones, are synthetic.
    lines = [
        make_click_event(BEFORE_LAST, "a", "exposed later", product_id=1),
        make_click_event(
            LAST, "b", "exposed later", user_agent="Spider", product_id=99
        ),
        make_click_event(BEFORE_LAST, "c", "early bird", product_id=7),
        make_click_event(BEFORE_LAST, "d", "no product"),
        make_click_event(LAST, "d", "a repeat", user_agent="Spider"),
        make_click_event(BEFORE_LAST, "e", None),
        make_click_event(LAST, "e", "named only in a repeat"),
        make_click_event(LAST, "f", "late"),
        make_click_event(LAST, "g", "late", product_id=99),
        make_click_event(BEFORE_LAST, None, "no product", user_agent="Spider"),
        *[(None, "f", BEFORE_LAST), ("{cut", "f", LAST)],
    ]
    data_dir = write_extracts(
        tmp_path,
        raw_products=[
            (1, *product, BEFORE_LAST),
            (7, *product, LAST),
            (None, *product, LAST),
        ]
        * 2,
        raw_clickstream=lines * 2,
    )
    lake = Lake(spark)
    monkeypatch.setattr(gold, "Lake", lambda *_: lake)
    gold.gold_ci_build(spark, data_dir)
    for target, expected_sessions in [
        (PRODUCTION_TARGET, ["exposed later", "no product"]),
        (gold.CI_TARGET, ["early bird", "late", "no product"]),
    ]:
        sessions_df = (
            lake.gold(target).read("fact_web_sessions").select("session_id", "events")
        )
        assert sorted(map(tuple, sessions_df.collect())) == [
            (session, 1) for session in expected_sessions
        ]


def test_change_feed_updates_stored_fact_table(spark, awkward_dir):
    lake = Lake(spark)
    changes_df = sales_refresh.fact_sales_changes(spark, awkward_dir, lake.root)
    old, new = (
        {
            row["order_item_id"]: row
            for row in select(awkward_dir, "FROM fact_sales", ingest_date)
        }
        for ingest_date in (BEFORE_LAST, LAST)
    )
    expected = {
        key: (
            {"change_type": "delete", **old[key]}
            if key not in new
            else {"change_type": "update" if key in old else "insert", **new[key]}
        )
        for key in old | new
        if old.get(key) != new.get(key)
    }
    assert {row["order_item_id"]: row for row in collect_rows(changes_df)} == expected
    assert len(Counter(row["change_type"] for row in expected.values())) == 3

    assert_tables_match_sql_definitions(lake.gold(), ["fact_sales"], awkward_dir)
    sales_refresh.apply_sales_changes(lake.gold(), changes_df)
    assert_tables_match_sql_definitions(lake.gold(), ["fact_sales"], awkward_dir)


@pytest.mark.parametrize("night_is_noted", [True, False])
def test_stale_fact_table_catches_up_on_missed_batches(
    spark, awkward_dir, night_is_noted
):
    lake = Lake(spark)
    stale_shop = open_shop(spark, awkward_dir).as_of(INGEST_DATES[1])
    if night_is_noted:
        gold.build_gold(stale_shop, lake.gold())
    else:
        lake.gold().overwrite("fact_sales", stale_shop.fact_sales)
    sales_refresh.fact_sales_changes(spark, awkward_dir, lake.root)
    assert_tables_match_sql_definitions(lake.gold(), ["fact_sales"], awkward_dir)
    assert lake.gold().notes() == {"fact_sales": str(LAST)}
