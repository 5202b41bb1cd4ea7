"""Streaming jobs for order and payment changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import HOUR
from tillhouse.lake import Lake, open_shop
from tillhouse.models import silver
from tillhouse.models.staging import exclude_test_customers
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.operators.intervals import count_following
from tillhouse.operators.joins import flag_matched_keys, lookup_join
from tillhouse.operators.merge import get_upsert_changes
from tillhouse.scratch import materialize, materialized
from tillhouse.shop import Shop
from tillhouse.sources.keyed import read_stored_versions, upsert_into
from tillhouse.sources.layouts import by_id_range
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.store import Draft, TableStore
from tillhouse.streaming.feed import BATCH_BYTES, Feed

PAYMENT_WINDOW = HOUR


def _select_source_rows(batch: DataFrame, table: str) -> DataFrame:
    return batch.filter(col("source") == table).select(*RAW_TABLES[table].names)


def upsert_orders(store: TableStore, batch: DataFrame) -> list[Draft]:
    """Clean a batch and upsert it into ``orders``."""
    with materialized(
        silver.orders(_select_source_rows(batch, "raw_orders"))
    ) as orders:
        return upsert_into(store, "orders", orders, "order_id", "updated_at")


def _update_order_totals(store: TableStore, orders: DataFrame) -> Draft:
    """Update the totals incrementally: add each new order version, retract the one it replaces."""
    existing = read_stored_versions(store, "orders", orders, "order_id")
    changes = get_upsert_changes(existing, orders, "order_id", "updated_at")
    signed_versions = explode_rows(
        {"version": col("new"), "sign": 1}, {"version": col("old"), "sign": -1}
    )
    deltas = (
        changes.select(signed_versions)
        .filter("version.is_real")
        .select(
            "version.order_date",
            "version.status",
            col("sign").alias("order_count"),
            (col("sign") * col("version.order_amount")).alias("order_amount"),
        )
    )
    # The totals have only one row per day and status, so they are rewritten in full.
    totals = (
        union_by_name([store.read("totals", like=deltas), deltas])
        .groupBy("order_date", "status")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_money("order_amount").alias("order_amount"),
        )
    )
    return store.replace("totals", totals.filter(col("order_count") > 0))


def update_order_totals(
    customers: DataFrame, store: TableStore, batch: DataFrame
) -> list[Draft]:
    """Upsert a batch, and update the ``totals`` of the orders that belong to ``customers``."""
    cleaned = silver.orders(_select_source_rows(batch, "raw_orders"))
    with materialized(
        flag_matched_keys(cleaned, customers, "customer_id", "is_real")
    ) as orders:
        upsert = partial(upsert_into, store, "orders", orders, "order_id", "updated_at")
        update_totals = partial(_update_order_totals, store, orders)
        drafts, totals = run_concurrently(store.spark, [upsert, update_totals])
        return [*drafts, totals]


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Match each distinct (``order_id``, ``created_at``) to payments within ``PAYMENT_WINDOW``."""
    payment_events = payments.withColumnRenamed("paid_at", "created_at")
    counts = count_following(
        orders, payment_events, "order_id", "created_at", PAYMENT_WINDOW, "payment_id"
    )
    count = col("following")
    return counts.select(
        "order_id",
        "created_at",
        count.alias("payment_count"),
        col("first_following").alias("first_paid_at"),
        when(count == 0, "unpaid")
        .when(count == 1, "paid")
        .otherwise("retried")
        .alias("outcome"),
    )


def _recompute_payment_matches(
    store: TableStore,
    affected_ids: DataFrame,
    new_orders: DataFrame,
    payments: DataFrame,
) -> Draft:
    """Recompute ``matches`` for the orders in ``affected_ids``, using the full payment history."""

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_ids, "order_id", "semi")

    def merge_matches(stored: DataFrame) -> DataFrame:
        matches = match_payments(
            union_by_name([filter_affected(stored), new_orders]),
            filter_affected(payments),
        )
        return union_by_name(
            [matches, lookup_join(stored, affected_ids, "order_id", "anti")]
        )

    layout = by_id_range("order_id")
    return store.rewrite(
        "matches",
        layout,
        layout.numbers_in(affected_ids),
        merge_matches,
        like=affected_ids,
    )


def update_payment_matches(store: TableStore, batch: DataFrame) -> list[Draft]:
    """Append the batch's payments, and recompute matches for orders affected by either stream."""
    new_orders = (
        _select_source_rows(batch, "raw_orders")
        .select("order_id", "created_at")
        .dropna()
    )
    new_payments = _select_source_rows(batch, "raw_payments").select(
        "order_id", "payment_id", "paid_at"
    )
    payments = store.append("payments", new_payments.dropna())
    with materialized(batch.select("order_id").dropna().distinct()) as affected_ids:
        return [
            payments,
            _recompute_payment_matches(
                store, affected_ids, new_orders, store.preview(payments)
            ),
        ]


ORDER_UPSERTS = Feed("order_upserts", ("raw_orders",), upsert_orders)
PAYMENT_MATCHES = Feed(
    "payment_matches",
    ("raw_orders", "raw_payments"),
    update_payment_matches,
    BATCH_BYTES,
)


def order_totals_feed(shop: Shop) -> Feed:
    """Build the order totals job from a snapshot of the shop's current non-test customers."""
    customers = materialize(
        exclude_test_customers(shop.silver_customers).select("customer_id")
    )
    return Feed(
        "order_totals", ("raw_orders",), partial(update_order_totals, customers)
    )


def stream_order_upserts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert order changes into a keyed table as they arrive.

    Without ``root``, this is a test run in a new lake, where a simulated crash replays one batch.
    """
    lake = Lake(spark, root)
    source = open_shop(spark, data_dir)
    return ORDER_UPSERTS.backfill(lake, source, crash_once=root is None).read("orders")


def stream_order_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain order counts and amounts by day and status for non-test customers."""
    source = open_shop(spark, data_dir)
    return order_totals_feed(source).backfill(Lake(spark, root), source).read("totals")


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Flag orders with no payment or multiple payments within an hour, in any arrival order."""
    return PAYMENT_MATCHES.backfill(Lake(spark, root), open_shop(spark, data_dir)).read(
        "matches"
    )
