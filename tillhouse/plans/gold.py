"""Build and test the Gold star schema, and expose its upstream staging tables."""

import logging
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import DAY, in_date_range
from tillhouse.lake import HELD_PREFIX, PRODUCTION_TARGET, Lake, open_shop
from tillhouse.models.gold import EXPECTATIONS, FACT_DATES, TABLES
from tillhouse.operators.expectations import check
from tillhouse.operators.frames import (
    explode_rows,
    literal_frame,
    count_table_rows,
    union_by_name,
)
from tillhouse.scratch import materialized
from tillhouse.shop import Shop
from tillhouse.sources.layouts import PartitionLayout, by_month
from tillhouse.sources.store import Draft, Snapshot, TableStore

log = logging.getLogger(__name__)

CI_TARGET = "ci"

RAW_INPUTS = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "raw_supplier_prices",
    "raw_clickstream",
)
SALES_INPUTS = ("raw_customers", "raw_orders", "raw_order_items")

# Silver tables that feed more than one Gold table.
SHARED_SILVER = ("silver_customers", "silver_products", "silver_orders")

# Metadata keys for the published build's test results, and the tables and keys of a held build.
TEST_RESULT_KEYS = ("tests", "passed")
HELD_BUILD_NAMES = tuple(HELD_PREFIX + name for name in (*TABLES, "tests"))


def get_table_layout(table: str) -> PartitionLayout | None:
    """Partition fact tables by month so date filters and nightly changes touch few partitions."""
    return by_month(FACT_DATES[table]) if table in FACT_DATES else None


def _write_table(shop: Shop, store: TableStore, table: str) -> Draft:
    return store.replace(table, shop.table(table), get_table_layout(table))


def build_gold(shop: Shop, store: TableStore, hold_failed: bool = False) -> bool:
    """Rebuild all Gold tables, test the written data, and return whether every test passed.

    Tables, test results and pass/fail status are committed atomically, so readers never see facts
    and dimensions from different builds, or a build without its status. With ``hold_failed``, a
    failed build is stored as ``held_<table>`` for inspection and the published tables are unchanged.
    """
    writes = [partial(_write_table, shop, store, table) for table in TABLES]
    *drafts, batch_date = run_concurrently(
        store.spark, [*writes, partial(shop.night_of, SALES_INPUTS)]
    )
    written_dfs = {draft.table: store.preview(draft) for draft in drafts}
    test_results = [
        row.asDict() for row in check(written_dfs.__getitem__, EXPECTATIONS).collect()
    ]
    failed_tests = [test for test in test_results if not test["passed"]]
    for test in failed_tests:
        log.info(
            "%(table_name)s.%(column_name)s: %(failures)d failures of %(test_name)s",
            test,
        )
    if failed_tests and hold_failed:
        store.commit(
            *[replace(draft, table=HELD_PREFIX + draft.table) for draft in drafts],
            held_tests=test_results,
        )
    else:
        metadata = {
            "tests": test_results,
            "passed": not failed_tests,
            "fact_sales": batch_date and batch_date.isoformat(),
        }
        store.commit(*drafts, retired=HELD_BUILD_NAMES, **metadata)
    return not failed_tests


@contextmanager
def _materialized_shop(
    spark: SparkSession, shop: Shop, tables: Collection[str]
) -> Iterator[Shop]:
    """Yield a shop with ``tables`` temporarily materialized, skipping those already stored."""
    missing_tables = [table for table in tables if table not in shop.stored]
    with ExitStack() as stack:
        writes = [
            partial(stack.enter_context, materialized(shop.table(t)))
            for t in missing_tables
        ]
        yield shop.using(**dict(zip(missing_tables, run_concurrently(spark, writes))))


def _build_with_shared_silver(shop: Shop, store: TableStore) -> None:
    """Run ``build_gold`` with the shared Silver tables materialized to avoid recomputing them."""
    with _materialized_shop(store.spark, shop, SHARED_SILVER) as shared_shop:
        build_gold(shared_shop, store)


def _as_of_with_shared_events(shop: Shop, batch_date: date) -> Shop:
    """Apply ``Shop.as_of`` but reuse computed events, as later batches never change an event's first copy."""
    as_of_shop = shop.as_of(batch_date)
    if "session_events" not in shop.computed:
        return as_of_shop
    is_ingested = in_date_range("ingest_date", last_day=batch_date)
    return as_of_shop.using(session_events=shop.session_events.filter(is_ingested))


def commit_untested(
    store: TableStore, draft: Draft, batch_date: date | None = None
) -> None:
    """Commit one table, as of ``batch_date`` if known, and clear the last build's test results."""
    store.commit(
        draft,
        retired=TEST_RESULT_KEYS,
        **{draft.table: batch_date and batch_date.isoformat()},
    )


def store_table(shop: Shop, store: TableStore, table: str) -> DataFrame:
    """Rebuild and commit one Gold table without tests, and read it back."""
    get_batch_date = partial(
        shop.night_of, SALES_INPUTS if table == "fact_sales" else ()
    )
    commit_untested(
        store,
        *run_concurrently(
            store.spark, [partial(_write_table, shop, store, table), get_batch_date]
        ),
    )
    return store.read(table)


def get_latest_test_results(snapshot: Snapshot) -> list[dict]:
    """Return the test results of the latest build, whether published or held."""
    return snapshot.notes.get(f"{HELD_PREFIX}tests") or snapshot.notes["tests"]


def gold_report(store: TableStore) -> DataFrame:
    """Return per-table row counts and test results for the latest build, published or held."""
    snapshot = store.snapshot()
    test_results = get_latest_test_results(snapshot)
    prefix = HELD_PREFIX if f"{HELD_PREFIX}tests" in snapshot.notes else ""
    tests_run = Counter(test["table_name"] for test in test_results)
    tests_failed = Counter(
        test["table_name"] for test in test_results if not test["passed"]
    )
    test_summary = literal_frame(
        store.spark,
        [
            (table, tests_run[table], tests_failed[table], not tests_failed)
            for table in TABLES
        ],
        "table_name string, tests_run bigint, tests_failed bigint, build_passed boolean",
    )
    table_dfs = {table: snapshot.read(prefix + table) for table in TABLES}
    return count_table_rows(store.spark, table_dfs).join(test_summary, "table_name")


def compare_targets(lake: Lake, first: str, second: str) -> DataFrame:
    """Count total rows and rows absent from the other target, per target and Gold table."""
    stores = {target: lake.gold(target) for target in (first, second)}

    def compare_table(table: str) -> DataFrame:
        dfs = [store.read(table) for store in stores.values()]
        combined_df = union_by_name(
            df.withColumn("_side", lit(side)) for side, df in enumerate(dfs)
        )
        row_counts = combined_df.groupBy(*dfs[0].columns).agg(
            array(*[count_if(col("_side") == side) for side in (0, 1)]).alias("_copies")
        )
        summaries = []
        for side, target in enumerate(stores):
            target_count = col("_copies")[side]
            other_count = col("_copies")[1 - side]
            summaries.append(
                {
                    "target": target,
                    "table_name": table,
                    "row_count": zero_if_null(F.sum(target_count)),
                    "rows_only_here": zero_if_null(
                        F.sum(when(other_count == 0, target_count))
                    ),
                }
            )
        return row_counts.agg(explode_rows(*summaries))

    return union_by_name(compare_table(table) for table in TABLES)


def gold_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    target: str = PRODUCTION_TARGET,
    hold_failed: bool = False,
) -> DataFrame:
    """Rebuild the star schema in a target, test it and record the results."""
    store = Lake(spark, root).gold(target)
    build_gold(open_shop(spark, data_dir, target=None), store, hold_failed)
    return gold_report(store)


def gold_ci_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and test Gold in the disposable ``ci`` target, and compare it with production.

    Without ``root``, this is a trial run in a new lake, whose production Gold is first seeded from
    all batches except the latest.
    """
    shop = open_shop(spark, data_dir, target=None)
    lake = Lake(spark, root)
    event_tables = [] if "silver_web_events" in shop.stored else ["session_events"]
    with _materialized_shop(spark, shop, event_tables) as shared_shop:
        if root is None:
            previous_shop = _as_of_with_shared_events(
                shared_shop, shop.last_night(RAW_INPUTS) - DAY
            )
            _build_with_shared_silver(previous_shop, lake.gold(PRODUCTION_TARGET))
        _build_with_shared_silver(shared_shop, lake.gold(CI_TARGET))
    return compare_targets(lake, PRODUCTION_TARGET, CI_TARGET)


def gold_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness, null, relationship and accepted-value tests on the star schema."""
    return check(open_shop(spark, data_dir).table, EXPECTATIONS)


def _rebuild_table(
    spark: SparkSession, data_dir: str, root: str | None, table: str
) -> DataFrame:
    return store_table(
        open_shop(spark, data_dir, target=None), Lake(spark, root).gold(), table
    )


def fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the sales fact table: one row per deduplicated, non-test order line, with revenue."""
    return _rebuild_table(spark, data_dir, root, "fact_sales")


def fact_web_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the session fact table: one row per web session, with funnel flags."""
    return _rebuild_table(spark, data_dir, root, "fact_web_sessions")


def dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer dimension, with signup cohort and first order date."""
    return _rebuild_table(spark, data_dir, root, "dim_customer")


def dim_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the product dimension, with current supplier cost and unit margin."""
    return _rebuild_table(spark, data_dir, root, "dim_product")


def dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the date dimension, which rolls forward with the run date."""
    return _rebuild_table(spark, data_dir, root, "dim_date")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer attributes used by Gold, including the test account flag."""
    return open_shop(spark, data_dir).stg_customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product attributes used by Gold."""
    return open_shop(spark, data_dir).stg_products


def stg_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing spend rows used by reports."""
    return open_shop(spark, data_dir).stg_marketing_spend


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from real customers, excluding test accounts."""
    return open_shop(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines, excluding duplicate storefront submissions."""
    return open_shop(spark, data_dir).stg_order_items


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment for each order, excluding gateway retries."""
    return open_shop(spark, data_dir).stg_payments


def current_supplier_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current cost from the supplier price history."""
    return open_shop(spark, data_dir).current_supplier_cost
