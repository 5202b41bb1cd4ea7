"""Incrementally refresh the stored sales fact table from unprocessed batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import DAY
from tillhouse.lake import Lake, open_shop
from tillhouse.models import gold, staging
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import (
    apply_changes,
    compute_change_feed,
    filter_by_batch_keys,
)
from tillhouse.plans.gold import (
    SALES_INPUTS,
    commit_untested,
    get_table_layout,
    store_table,
)
from tillhouse.scratch import materialize
from tillhouse.shop import Shop, get_last_loaded_night
from tillhouse.sources.store import TableStore

FACT, KEY = "fact_sales", "order_item_id"


def find_affected_orders(
    stored_fact: DataFrame, shop: Shop, watermark: date
) -> DataFrame:
    """Return the IDs of all orders whose fact rows may have changed since ``watermark``.

    The watermark date is included, since its batch may have been re-ingested after the fact table
    was written.
    """
    recent_batches = shop.since(watermark)
    stored_customers = stored_fact.select("customer_id").distinct()
    real_customers = staging.exclude_test_customers(shop.silver_customers).select(
        "customer_id"
    )
    changed_customers = compute_change_feed(
        stored_customers, real_customers, "customer_id"
    ).select("customer_id")
    change_sources = [
        recent_batches.raw("raw_orders"),
        recent_batches.raw("raw_order_items"),
        lookup_join(shop.silver_orders, changed_customers, "customer_id", "semi"),
    ]
    return union_by_name(df.select("order_id") for df in change_sources).distinct()


def compute_sales_changes(
    stored_fact: DataFrame, shop: Shop, watermark: date | None
) -> DataFrame:
    """Compute the change feed that brings a fact table loaded through ``watermark`` up to date.

    Each fact row depends only on its own order, so only the affected orders are recomputed.
    If the watermark is unknown, the full table is compared.
    """
    if watermark is None:
        return compute_change_feed(stored_fact, shop.fact_sales, KEY)
    affected_orders = materialize(find_affected_orders(stored_fact, shop, watermark))

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_orders, "order_id", "semi")

    refreshed_fact = gold.build_sales_fact(
        staging.deduplicate_order_lines(filter_affected(shop.silver_order_items)),
        staging.filter_real_customer_orders(
            filter_affected(shop.silver_orders), shop.silver_customers
        ),
    )
    return compute_change_feed(filter_affected(stored_fact), refreshed_fact, KEY)


def apply_sales_changes(
    store: TableStore, changes: DataFrame, batch_date: date | None = None
) -> None:
    """Merge a change feed into the stored fact table and set its watermark to ``batch_date``.

    Only the affected month partitions are rewritten. The operation is idempotent.
    """
    layout = get_table_layout(FACT)
    affected_months = layout.numbers_in(
        union_by_name([changes, filter_by_batch_keys(store.read(FACT), changes, KEY)])
    )
    if not affected_months:
        store.commit(**{FACT: batch_date and batch_date.isoformat()})
        return
    draft = store.rewrite(
        FACT, layout, affected_months, lambda df: apply_changes(df, changes, KEY)
    )
    commit_untested(store, draft, batch_date)


def fact_sales_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply pending inserts, updates and deletes to the stored fact table, and return them.

    If the table does not exist, it is first built from all batches except the latest.
    """
    shop = open_shop(spark, data_dir, target=None)
    store = Lake(spark, root).gold()
    batch_date = shop.night_of(SALES_INPUTS)
    if FACT not in store.tables():
        store_table(
            shop.as_of((batch_date or shop.last_night(SALES_INPUTS)) - DAY), store, FACT
        )
    watermark = get_last_loaded_night(store.snapshot(), FACT)
    is_incremental = watermark and batch_date and watermark <= batch_date
    changes = materialize(
        compute_sales_changes(
            store.read(FACT), shop, watermark if is_incremental else None
        )
    )
    apply_sales_changes(store, changes, batch_date)
    return changes
