"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tests.compare import assert_matches_sql_definition, get_physical_plan
from tests.shops import INGEST_DATES
from tillhouse.audit.clickstream import clickstream_line_fates
from tillhouse.audit.quality import source_constraint_checks
from tillhouse.audit.reconciliation import silver_gold_gap
from tillhouse.lake import Lake, open_shop
from tillhouse.operators import nights
from tillhouse.operators.merge import filter_by_batch_keys
from tillhouse.pinned import (
    RUN_START,
    checkpoint_totals,
    dashboard_refresh,
    revenue_summary,
)
from tillhouse.plans.gold import gold_ci_build, gold_tests
from tillhouse.plans.silver import build_silver, dq_log
from tillhouse.scratch import materialize
from tillhouse.sources.control import LoadRule
from tillhouse.sources.extracts import Extracts


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each Parquet write triggered by the test."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def spy_parquet(self, *args, **options):
        plans.append(get_physical_plan(self._df))
        original_parquet(self, *args, **options)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    return plans


def listed(plan, field_name):
    return " ".join(re.findall(rf"{field_name}: (?:\[.*?\]|struct<.*?>)", plan))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "table", ["parsed_web_events", "silver_web_events", "fact_web_sessions"]
)
def test_clickstream_json_is_parsed_once(spark, awkward_dir, table):
    df = open_shop(spark, awkward_dir).table(table)
    df.toArrow()
    assert get_physical_plan(df).count("from_json") == 1


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("audit", [checkpoint_totals, clickstream_line_fates])
def test_events_and_quarantine_share_one_parse(spark, awkward_dir, audit):
    df = audit(spark, awkward_dir)
    df.toArrow()
    assert get_physical_plan(df).count("from_json") == 1


@pytest.mark.usefixtures("like_a_cluster")
def test_full_event_rows_are_shuffled_once(spark, awkward_dir):
    def find_full_row_shuffles(node):
        children = node.children()
        child_hashes = {
            key
            for i in range(children.size())
            for key in find_full_row_shuffles(children.apply(i))
        }
        is_full_row_shuffle = (
            node.nodeName() == "Exchange" and "utm_source" in node.schema().json()
        )
        return (
            child_hashes | {node.semanticHash()}
            if is_full_row_shuffle
            else child_hashes
        )

    plan = (
        open_shop(spark, awkward_dir)
        .silver_web_events._jdf.queryExecution()
        .executedPlan()
    )
    assert len(find_full_row_shuffles(plan.initialPlan())) == 1


def test_ci_build_cleans_events_once_and_other_tables_once_per_target(
    spark, awkward_dir, written_plans
):
    gold_ci_build(spark, awkward_dir)
    plans = "".join(written_plans)
    assert plans.count("raw_clickstream.parquet") == 1
    assert (
        plans.count("raw_customers.parquet") == plans.count("raw_products.parquet") == 2
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_materialized_events_with_null_product_id_skip_catalog_join_shuffle(
    spark, awkward_dir
):
    shop = open_shop(spark, awkward_dir)
    sessions_df = shop.using(
        session_events=materialize(shop.session_events)
    ).fact_web_sessions
    join_subplan = get_physical_plan(sessions_df).partition("SortMergeJoin")[2]
    assert listed(join_subplan, "PushedFilters").startswith(
        "PushedFilters: [IsNotNull(product_id)]"
    )
    assert_matches_sql_definition(sessions_df, "fact_web_sessions", awkward_dir)


def test_updating_dq_log_scans_same_sources_as_initial_write(
    spark, awkward_dir, written_plans
):
    root = Lake(spark).root
    for _ in range(2):
        dq_log(spark, awkward_dir, root)
    initial_scans, update_scans = (
        sorted(re.findall(r"raw_\w+\.parquet", plan)) for plan in written_plans
    )
    assert initial_scans and update_scans == initial_scans


def test_events_and_prices_reuse_catalog_written_in_same_run(
    spark, awkward_dir, written_plans
):
    lake = Lake(spark)
    source = open_shop(spark, awkward_dir)
    for table in ("raw_products", "raw_supplier_prices", "raw_clickstream"):
        lake.bronze.write_nights(table, source.raw(table))
    tables = ["silver_web_events", "silver_supplier_prices", "silver_products"]
    build_silver(lake, INGEST_DATES[-1], tables)
    assert "".join(written_plans).count("bronze/raw_products") == 1
    for table in tables:
        assert_matches_sql_definition(lake.silver.read(table), table, awkward_dir)


def test_high_water_mark_filter_is_pushed_down(spark, awkward_dir):
    rule = LoadRule("raw_orders", "shop", "incremental", "updated_at", RUN_START)
    plan = get_physical_plan(Extracts(spark, awkward_dir).extract(rule, RUN_START))
    assert "GreaterThan(updated_at" in listed(plan, "PushedFilters")


def test_ingest_date_filter_prunes_partitions(spark, awkward_dir):
    lake = Lake(spark)
    lake.bronze.write_nights(
        "raw_orders", open_shop(spark, awkward_dir).raw("raw_orders")
    )
    plan = get_physical_plan(lake.landed().since(INGEST_DATES[-1]).silver_orders)
    assert str(INGEST_DATES[-1]) in listed(plan, "PartitionFilters")


def test_latest_ingest_date_lookup_skips_older_batches(spark, awkward_dir, monkeypatch):
    captured_dfs = []
    original_nights_of = nights.nights_of

    def spy_nights_of(tables):
        captured_dfs.append(original_nights_of(tables))
        return captured_dfs[-1]

    def count_scanned_rows(node):
        if "QueryStage" in node.nodeName():
            return count_scanned_rows(node.plan())
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(
            count_scanned_rows(children.apply(i)) for i in range(children.size())
        )

    monkeypatch.setattr(nights, "nights_of", spy_nights_of)
    shop = open_shop(spark, awkward_dir)
    assert shop.last_night() == INGEST_DATES[-1]
    plans = [
        df._jdf.queryExecution().executedPlan().executedPlan() for df in captured_dfs
    ]
    assert sum(map(count_scanned_rows, plans)) == shop.raw("raw_customers").count()


def test_small_batch_is_broadcast_to_avoid_shuffling_history(spark):
    history_df = spark.range(10**12)
    batch_df = materialize(spark.range(10))
    plan = get_physical_plan(filter_by_batch_keys(history_df, batch_df, "id"))
    assert re.search(r"BroadcastHashJoin.*\n[\s:+-]*Range", plan)


def test_lake_report_scans_fact_table_with_pushdown_and_column_pruning(
    spark, awkward_dir
):
    lake = Lake(spark)
    source = open_shop(spark, awkward_dir)
    lake.gold().overwrite("fact_sales", source.fact_sales)
    plan = get_physical_plan(revenue_summary(spark, lake.root))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "LessThanOrEqual(order_date" in listed(plan, "PushedFilters")
    assert re.findall(r"[<,](\w+):", listed(plan, "ReadSchema")) == [
        "order_date",
        "gross_revenue",
        "status",
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "table", ["fact_sales", "silver_web_events", "dim_customer", "dq_log"]
)
def test_broadcast_is_not_forced_for_unbounded_tables(spark, awkward_dir, table):
    assert "Broadcast" not in get_physical_plan(
        open_shop(spark, awkward_dir).table(table)
    )


def get_union_stage_id_columns(df):
    """Return the ID columns in the plan between each Union and its nearest upstream shuffles."""

    def collect_id_columns(node, in_union):
        columns = node.schema().fieldNames() if in_union else []
        id_columns = {name for name in columns if name.endswith("_id")}
        in_union = {"Union": True, "Exchange": False}.get(node.nodeName(), in_union)
        children = node.children()
        return id_columns.union(
            *[
                collect_id_columns(children.apply(i), in_union)
                for i in range(children.size())
            ]
        )

    return collect_id_columns(
        df._jdf.queryExecution().executedPlan().initialPlan(), False
    )


def test_silver_gold_gap_aggregates_each_table_in_separate_stage(spark, awkward_dir):
    assert get_union_stage_id_columns(silver_gold_gap(spark, awkward_dir)) == set()


@pytest.mark.parametrize("audit", [source_constraint_checks, gold_tests])
def test_expectations_aggregate_each_table_in_separate_stage(spark, awkward_dir, audit):
    assert get_union_stage_id_columns(audit(spark, awkward_dir)) == set()
