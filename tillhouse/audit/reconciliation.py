"""Reconcile payments with sales, and row counts across layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, zero_if_null
from tillhouse.functions.times import in_date_range
from tillhouse.lake import open_shop
from tillhouse.models.gold import sum_lines_by_order
from tillhouse.models.rules import is_billable
from tillhouse.operators.frames import literal_frame, union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.shop import Shop


def build_order_ledger(shop: Shop) -> DataFrame:
    """Join each non-test order to its line item total and first payment, or null if missing."""
    line_totals_df = sum_lines_by_order(shop.stg_order_items).select(
        "order_id", col("gross_revenue").cast(MONEY_TOTAL_TYPE).alias("lines_total")
    )
    payments_df = shop.stg_payments.select(
        "order_id", col("amount").alias("paid_amount")
    )
    return shop.stg_orders.join(line_totals_df, "order_id", "left").join(
        payments_df, "order_id", "left"
    )


def reconcile_payments(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Check that first payments equal gross revenue for all orders, or those up to ``through``.

    Totals match only if retries, duplicate line items and test accounts are all handled correctly.
    """
    orders_df = build_order_ledger(open_shop(spark, data_dir)).filter(
        in_date_range("order_date", last_day=through)
    )
    difference = (col("payments_total") - col("gross_revenue")).cast(MONEY_TOTAL_TYPE)
    return orders_df.agg(
        count_if(is_billable()).alias("billable_orders"),
        sum_money("lines_total", is_billable()).alias("gross_revenue"),
        count("paid_amount").alias("paid_orders"),
        sum_money("paid_amount").alias("payments_total"),
    ).withColumns({"difference": difference, "reconciled": difference == 0})


def order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header, line items and payment disagree, with the first failed check."""
    lines_total = col("lines_total")
    paid_amount = col("paid_amount")
    reason = (
        when(isnull("status"), "unmapped_status")
        .when(lines_total.isNull(), "no_lines")
        .when(col("order_amount") != lines_total, "header_differs")
        .when(~is_billable() & paid_amount.isNotNull(), "paid_but_cancelled")
        .when(is_billable() & paid_amount.isNull(), "unpaid")
        .when(paid_amount != lines_total, "payment_differs")
    )
    return (
        build_order_ledger(open_shop(spark, data_dir))
        .select(
            "order_id",
            "status",
            "order_amount",
            lines_total,
            paid_amount,
            reason.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def _count_rows_by_outcome(shop: Shop, table: str, deduped_df: DataFrame) -> DataFrame:
    """Count a table's raw and Silver rows, labelled by layer or outcome in ``counts_as``.

    Each row of ``deduped_df`` represents ``count`` deduplicated Silver rows and carries their
    customer's ``is_test`` flag. A null flag marks an orphan.

    Counts are aggregated before the union. Spark allocates a union's tasks to its branches by
    compressed size, which would otherwise put millions of ID-only rows in a single task.
    """
    outcome = (
        when(isnull("is_test"), "orphan").when(col("is_test"), "test").otherwise("kept")
    )
    layer_count_dfs = [
        shop.table(f"{layer}_{table}")
        .groupBy()
        .count()
        .withColumn("counts_as", lit(layer))
        for layer in ("raw", "silver")
    ]
    outcome_counts_df = deduped_df.groupBy(outcome.alias("counts_as")).agg(
        F.sum("count").alias("count")
    )
    return union_by_name([*layer_count_dfs, outcome_counts_df]).withColumn(
        "table_name", lit(table)
    )


def silver_gold_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute raw, Silver and Gold row count gaps to duplicates, orphans and test accounts."""
    shop = open_shop(spark, data_dir)
    customers_df = shop.silver_customers.select("customer_id", "is_test")
    orders_df = lookup_join(shop.silver_orders, customers_df, "customer_id").select(
        "order_id", "is_test"
    )

    def count_per_order(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").count().join(orders_df, "order_id", "left")

    deduped_dfs = {
        "customers": customers_df.withColumn("count", lit(1)),
        "orders": orders_df.withColumn("count", lit(1)),
        "order_items": count_per_order(shop.stg_order_items),
        "payments": count_per_order(shop.stg_payments),
    }
    tables_df = literal_frame(
        spark, [[table] for table in deduped_dfs], "table_name string"
    )
    counts = {
        label: zero_if_null(F.sum(when(col("counts_as") == label, col("count"))))
        for label in ("raw", "silver", "orphan", "test", "kept")
    }
    counts["duplicate"] = (
        counts["silver"] - counts["orphan"] - counts["test"] - counts["kept"]
    )
    labels = ("raw", "silver", "duplicate", "orphan", "test", "kept")
    return (
        union_by_name(
            [
                tables_df,
                *[
                    _count_rows_by_outcome(shop, table, df)
                    for table, df in deduped_dfs.items()
                ],
            ]
        )
        .groupBy("table_name")
        .agg(*[counts[label].alias(f"{label}_rows") for label in labels])
    )
