"""Load the Silver tables through a run date, together or individually."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.functions.times import DAY
from tillhouse.lake import Lake, open_shop
from tillhouse.models.quality_log import LOGGED_RULES_BY_TABLE, build_quality_log
from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.plans.backlog import (
    KEPT_EVENTS,
    QUARANTINE_TABLE,
    REBUILD_HANDLERS,
    UPDATE_HANDLERS,
    Backlog,
    add_to_log,
)
from tillhouse.plans.runs import BeforeCommit, carry_on
from tillhouse.shop import Shop, get_last_loaded_night
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.schemas import RAW_TABLES, raw_name
from tillhouse.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

TABLES = tuple(UPDATE_HANDLERS)

# These tables commit sequentially so that readers never see a batch's payments or order lines
# before its orders.
SEQUENTIAL_TABLES = ("silver_orders", "silver_payments", "silver_order_items")

# The dependent tables validate rows against the stored product catalog, so they run after it.
CATALOG = "silver_products"
AFTER_CATALOG = (KEPT_EVENTS, "silver_supplier_prices")


def validate_run_date(
    snapshot: Snapshot, run_date: date, tables: Collection[str] = TABLES
) -> None:
    """Reject a run date earlier than any table's watermark, since a merge can't be undone."""
    for table in tables:
        watermark = get_last_loaded_night(snapshot, table)
        if watermark and run_date < watermark:
            raise ValueError(
                f"{table} has reached {watermark}; replay {run_date} under another root"
            )


def update_table(
    store: TableStore,
    source: Shop,
    table: str,
    run_date: date,
    before_commit: BeforeCommit = carry_on,
    after: Collection[str] = (),
) -> None:
    """Apply the run date's batch and any missed batches in one commit.

    The commit records the run date as the watermark for the next update. ``after`` lists the
    tables already updated in this run. A watermark alone does not prove that a table is current,
    since the batch may have been re-ingested.
    """
    snapshot = store.snapshot()
    validate_run_date(snapshot, run_date, [table])
    watermark = get_last_loaded_night(snapshot, table)
    start_date = watermark and min(watermark + DAY, run_date)
    current_tables = [
        name for name in after if get_last_loaded_night(snapshot, name) == run_date
    ]
    drafts = UPDATE_HANDLERS[table](
        Backlog(snapshot, table, source.as_of(run_date), start_date, current_tables)
    )
    before_commit(table)
    updated_tables = {
        table,
        *(draft.table for draft in drafts if draft.table in TABLES),
    }
    store.commit(*drafts, **dict.fromkeys(updated_tables, run_date.isoformat()))
    log.info(
        "%s: %s through %s",
        table,
        "updated" if drafts else "no batch, unchanged",
        run_date,
    )


def for_each_table(
    spark: SparkSession, update: Callable[..., None], tables: Collection[str] = TABLES
) -> None:
    """Call ``update`` for each Silver table, concurrently where dependencies allow.

    The quarantine table is updated with the events, so it gets its own call only if they are
    excluded. Tables that waited for the catalog receive it in ``after``; see ``update_table``.
    """
    handled_separately = (
        [*SEQUENTIAL_TABLES, QUARANTINE_TABLE]
        if KEPT_EVENTS in tables
        else SEQUENTIAL_TABLES
    )
    catalog_dependents = [
        table for table in AFTER_CATALOG if table in tables and CATALOG in tables
    ]

    def update_in_order() -> None:
        for table in SEQUENTIAL_TABLES:
            if table in tables:
                update(table)

    def update_with_dependents(table: str) -> None:
        update(table)
        if table == CATALOG:
            run_concurrently(
                spark,
                [partial(update, name, after=[CATALOG]) for name in catalog_dependents],
            )

    independent_tables = [
        table
        for table in tables
        if table not in (*handled_separately, *catalog_dependents)
    ]
    run_concurrently(
        spark,
        [
            update_in_order,
            *[partial(update_with_dependents, name) for name in independent_tables],
        ],
    )


def build_silver(lake: Lake, run_date: date, tables: Collection[str] = TABLES) -> None:
    """Update Silver from the lake's Bronze layer, ignoring batches after ``run_date``."""
    update = partial(update_table, lake.silver, lake.landed(), run_date=run_date)
    for_each_table(lake.spark, update, tables)


def silver_report(lake: Lake) -> DataFrame:
    """Return each stored Silver table's row count and the sum of its monetary column, if any."""
    snapshot = lake.silver.snapshot()

    def select_metric_inputs(table: str) -> DataFrame:
        df = snapshot.read(table)
        amount_cols = [
            col(name).alias("amount") for name, dtype in df.dtypes if "decimal" in dtype
        ]
        return df.select(
            lit(table).alias("table_name"), lit(True).alias("is_row"), *amount_cols
        )

    table_names_df = literal_frame(
        lake.spark, [[table] for table in TABLES], "table_name string"
    )
    return (
        union_by_name([table_names_df, *map(select_metric_inputs, TABLES)])
        .groupBy("table_name")
        .agg(
            count("is_row").alias("row_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount_total"),
        )
    )


def silver_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest all extracts into Bronze and build Silver as of ``run_date`` or the latest batch."""
    source = Extracts(spark, data_dir)
    lake = Lake(spark, root)

    def ingest_table(table: str) -> None:
        lake.bronze.write_nights(table, source.read_checked(table))

    run_concurrently(spark, [partial(ingest_table, table) for table in RAW_TABLES])
    return silver_update(spark, lake.root, run_date or lake.landed().last_night())


def silver_update(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Incrementally load a lake's Bronze batches into Silver through ``run_date``."""
    lake = Lake(spark, root)
    build_silver(lake, run_date)
    return silver_report(lake)


def silver_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Fully rebuild Silver from Bronze so that rule changes also apply to existing rows.

    Readers see the old tables until a single commit replaces them all.
    """
    lake = Lake(spark, root)
    source = lake.landed()
    snapshot = lake.silver.snapshot()
    watermarks = dict.fromkeys(TABLES, source.last_night().isoformat())
    writes = [
        partial(handler, Backlog(snapshot, table, source))
        for table, handler in REBUILD_HANDLERS.items()
    ]
    lake.silver.commit(*chain(*run_concurrently(spark, writes)), **watermarks)
    return silver_report(lake)


def _overwrite_table(
    spark: SparkSession, data_dir: str, root: str | None, table: str
) -> DataFrame:
    """Rebuild a table from all batches, commit it with its quality log entries, and read it back."""
    source = Shop(open_shop(spark, data_dir).raw)
    store = Lake(spark, root).silver
    snapshot = store.snapshot()
    writes = [partial(UPDATE_HANDLERS[table], Backlog(snapshot, table, source))]
    if table in LOGGED_RULES_BY_TABLE:
        writes.append(
            lambda: [add_to_log(snapshot, build_quality_log(source.raw, [table]))]
        )
    # The watermark is cleared, so the table's next nightly update starts from the first batch.
    store.commit(*chain(*run_concurrently(spark, writes)), **{table: None})
    return store.read(table)


def _merge_backlog(
    spark: SparkSession, data_dir: str, root: str | None, table: str
) -> DataFrame:
    """Merge unprocessed batches into the stored table.

    A missing table is created from the earlier batches, then the latest is merged incrementally.
    """
    source = open_shop(spark, data_dir)
    store = Lake(spark, root).silver
    latest_batch_date = source.last_night([raw_name(table)])
    if table not in store.tables():
        update_table(store, source, table, latest_batch_date - DAY)
    watermark = get_last_loaded_night(store.snapshot(), table) or latest_batch_date
    update_table(store, source, table, max(latest_batch_date, watermark))
    return store.read(table)


def silver_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one cleaned row per customer and log the number of test accounts."""
    return _overwrite_table(spark, data_dir, root, "silver_customers")


def silver_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one cleaned row per product."""
    return _overwrite_table(spark, data_dir, root, "silver_products")


def silver_supplier_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cleaned price history, logging dropped duplicates and unknown products."""
    return _overwrite_table(spark, data_dir, root, "silver_supplier_prices")


def silver_marketing_spend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cleaned marketing spend, logging dropped duplicates and rows with blank spend."""
    return _overwrite_table(spark, data_dir, root, "silver_marketing_spend")


def silver_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert order batches into the stored table, keeping the latest version of each order."""
    return _merge_backlog(spark, data_dir, root, "silver_orders")


def silver_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert payment batches into the stored table, keeping the latest version of each payment."""
    return _merge_backlog(spark, data_dir, root, "silver_payments")


def silver_order_items(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert order lines with new IDs into the stored table. Existing lines are never updated."""
    return _merge_backlog(spark, data_dir, root, "silver_order_items")


def parsed_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable clickstream lines as typed events, before cleaning."""
    return open_shop(spark, data_dir).parsed_web_events


def web_events_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write unparseable clickstream lines to the quarantine table, unmodified."""
    return _overwrite_table(spark, data_dir, root, "web_events_quarantine")


def silver_web_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cleaned web events, the dropped events and the quarantine table."""
    return _overwrite_table(spark, data_dir, root, "silver_web_events")


def dq_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Log the number of rows affected by each cleaning rule in each nightly run."""
    return _overwrite_table(spark, data_dir, root, "dq_log")
