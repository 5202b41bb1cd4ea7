"""Queries for the dashboard's KPIs, five visuals and slicers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide
from tillhouse.functions.times import year_month
from tillhouse.lake import open_shop
from tillhouse.models.measures import customer_type, funnel_counts, revenue
from tillhouse.models.rules import ALL, UNKNOWN, is_billable
from tillhouse.operators.frames import explode_rows, union_by_name
from tillhouse.operators.joins import lookup_join

TOP_PRODUCTS = 10


def revenue_summary(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Return gross, returned and net revenue for all orders, or for those up to ``through``."""
    order_lines = open_shop(spark, data_dir).period("fact_sales", None, through)
    return order_lines.filter(is_billable()).agg(*revenue())


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per month. Dates outside ``dim_date`` get a null month."""
    shop = open_shop(spark, data_dir)
    # Safe to broadcast: the date dimension has one row per day regardless of sales volume.
    month_lookup = broadcast(
        shop.dim_date.select(col("date_day").alias("order_date"), "year_month")
    )
    return (
        shop.billable_orders.join(month_lookup, "order_date", "left")
        .groupBy("year_month")
        .agg(F.count("*").alias("order_count"), *revenue())
    )


def top_products(
    spark: SparkSession, data_dir: str, size: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``size`` products by gross revenue."""
    shop = open_shop(spark, data_dir)
    sort_order = [desc("gross_revenue"), asc("product_id")]
    return (
        shop.billable_sales.groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), *revenue("gross"))
        .orderBy(*sort_order)
        .limit(size)
        .join(shop.silver_products, "product_id", "left")
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("revenue_rank"),
            "product_id",
            "product_name",
            "category",
            "units",
            "gross_revenue",
        )
    )


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, order count and revenue by the customer's current city."""
    shop = open_shop(spark, data_dir)
    revenue_cols = ("gross_revenue", "returned_revenue", "net_revenue")
    return (
        shop.billable_orders.groupBy("customer_id")
        .agg(F.count("*").alias("order_count"), *revenue())
        .join(shop.dim_customer, "customer_id")
        .groupBy("city")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            *[sum_money(name).alias(name) for name in revenue_cols],
        )
    )


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer count, order count and revenue for new and returning customers."""
    shop = open_shop(spark, data_dir)
    first_orders = shop.dim_customer.select("customer_id", "first_order_date")
    return (
        lookup_join(shop.billable_orders, first_orders, "customer_id")
        .withColumns(
            {"year_month": year_month("order_date"), "customer_type": customer_type()}
        )
        .groupBy("year_month", "customer_type")
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            F.count("*").alias("order_count"),
            *revenue("gross"),
        )
    )


def web_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each stage of the conversion funnel."""
    stage_counts = funnel_counts()
    previous_counts = [lit(None), *stage_counts.values()]
    stages = [
        {
            "stage_number": stage_number,
            "stage": stage,
            "session_count": count,
            "share_of_all": safe_divide(count, stage_counts["sessions"]),
            "share_of_previous": safe_divide(count, previous_counts[stage_number]),
        }
        for stage_number, (stage, count) in enumerate(stage_counts.items())
    ]
    return open_shop(spark, data_dir).fact_web_sessions.agg(explode_rows(*stages))


def _aggregate_sales_visuals(order_lines: DataFrame) -> DataFrame:
    """Aggregate the four sales visuals in one pass over order lines with customer attributes."""
    labels = {
        "revenue_by_month": year_month("order_date"),
        "revenue_by_city": coalesce("city", lit(UNKNOWN)),
        "top_products": col("product_id").cast("string"),
        "new_vs_returning": customer_type(),
    }
    grouping_keys = explode_rows(
        *[{"visual": visual, "label": label} for visual, label in labels.items()]
    )
    is_customer_count = col("visual") == "new_vs_returning"
    is_top_products = col("visual") == "top_products"
    customer_count = count_distinct(when(is_customer_count, col("customer_id")))
    totals = (
        order_lines.select(grouping_keys, "customer_id", "gross_revenue")
        .groupBy("visual", "label")
        .agg(
            when(is_customer_count, customer_count)
            .otherwise(F.sum("gross_revenue"))
            .alias("total")
        )
    )
    # The top-N limit only affects products; every other label has its own window partition.
    # Spark applies the window group limit in each task before the shuffle.
    rank_window = Window.partitionBy(
        "visual", when(~is_top_products, col("label"))
    ).orderBy(desc("total"), when(is_top_products, col("label").cast("bigint")))
    return (
        totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TOP_PRODUCTS)
        .drop("place")
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    category: str = ALL,
) -> DataFrame:
    """Compute all five visuals with optional date and category filters. The funnel ignores category."""
    shop = open_shop(spark, data_dir)
    order_lines = shop.period("fact_sales", first_day, last_day).filter(is_billable())
    if category != ALL:
        products = shop.silver_products.filter(col("category") == category).select(
            "product_id"
        )
        order_lines = lookup_join(order_lines, products, "product_id", "semi")
    customers = shop.dim_customer.select("customer_id", "city", "first_order_date")

    stages = [
        {"visual": "web_funnel", "label": stage, "total": count}
        for stage, count in funnel_counts().items()
    ]
    funnel = shop.period("fact_web_sessions", first_day, last_day).agg(
        explode_rows(*stages)
    )
    visuals = union_by_name(
        [
            _aggregate_sales_visuals(
                lookup_join(order_lines, customers, "customer_id")
            ),
            funnel,
        ]
    )
    return visuals.withColumn("total", col("total").cast(MONEY_TOTAL_TYPE))


def explode_with_subtotal(label: Column) -> Column:
    """Explode each row into two: one with its own label and one with the subtotal label."""
    return explode(array(coalesce(label, lit(UNKNOWN)), lit(ALL)))


def revenue_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and exact distinct counts by month, category and city, with ``(all)`` subtotals.

    A cube with two distinct counts would expand each order line 24 times. Since an order has one
    month and a customer has one city, rolling up from lines to orders to customers keeps the counts
    additive, and each step only doubles rows that the previous step has already aggregated.
    """
    shop = open_shop(spark, data_dir)
    revenue_aggs = [
        sum_money(name).alias(name) for name in ("gross_revenue", "net_revenue")
    ]
    categories = shop.silver_products.select("product_id", "category")
    order_totals = (
        lookup_join(shop.billable_sales, categories, "product_id")
        .withColumn("category", explode_with_subtotal(col("category")))
        .groupBy("order_id", "customer_id", "order_date", "category")
        .agg(*revenue("gross", "net"))
    )
    customer_totals = (
        order_totals.withColumn(
            "year_month", explode_with_subtotal(year_month("order_date"))
        )
        .groupBy("customer_id", "year_month", "category")
        .agg(*revenue_aggs, F.count("*").alias("order_count"))
    )
    return (
        lookup_join(
            customer_totals,
            shop.dim_customer.select("customer_id", "city"),
            "customer_id",
        )
        .withColumn("city", explode_with_subtotal(col("city")))
        .groupBy("year_month", "category", "city")
        .agg(
            *revenue_aggs,
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customer_count"),
        )
    )
