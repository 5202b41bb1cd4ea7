"""Sales reports: margins, revenue trends, order values and payment methods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    percentile_approx,
    sequence,
    trunc,
    when,
)

from tillhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    zero_if_null,
    safe_divide,
)
from tillhouse.functions.times import utc_date, year_month
from tillhouse.lake import open_shop
from tillhouse.models.measures import revenue
from tillhouse.models.rules import is_billable, is_returned
from tillhouse.models.staging import exclude_test_customers
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.dashboard import explode_with_subtotal
from tillhouse.scratch import materialize
from tillhouse.shop import Shop

# 52 weeks, so that a day is compared with the same weekday.
YEAR_AGO_DAYS = 364

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 1000


def margin_at_sale_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margin by category, using the supplier cost as of each order date.

    Returned order lines are excluded.
    """
    shop = open_shop(spark, data_dir)
    daily_sales = (
        shop.billable_sales.filter(~is_returned())
        .groupBy("product_id", col("order_date").alias("on"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            *revenue("gross"),
        )
    )
    prices = (
        shop.silver_supplier_prices.filter(isnotnull("effective_date"))
        .groupBy("product_id", col("effective_date").alias("on"))
        .agg(F.min("supplier_cost").alias("price"))
    )
    # As-of join. Both sides are aggregated to one row per product and day, which bounds the window
    # size. Price rows have a null "lines" value, so they sort before the same day's sales.
    as_of_window = Window.partitionBy("product_id").orderBy(
        "on", asc_nulls_first("lines")
    )
    sales_with_cost = (
        union_by_name([daily_sales, prices])
        .withColumn(
            "cost", col("units") * last("price", ignorenulls=True).over(as_of_window)
        )
        .filter(isnotnull("lines"))
    )
    return (
        sales_with_cost.join(shop.silver_products, "product_id", "left")
        .groupBy(year_month("on").alias("year_month"), "category")
        .agg(
            sum_money("gross_revenue").alias("revenue"),
            zero_if_null(F.sum(when(isnull("cost"), col("lines")))).alias(
                "uncosted_lines"
            ),
            sum_money("cost").alias("cost"),
            sum_money(col("gross_revenue") - col("cost")).alias("margin"),
        )
    )


def daily_category_revenue(shop: Shop) -> DataFrame:
    """Aggregate ``gross_revenue`` for each ``category`` and ``date_day`` that has sales."""
    categories = shop.silver_products.select("product_id", "category").dropna()
    return (
        lookup_join(shop.billable_sales, categories, "product_id", "inner")
        .groupBy("category", col("order_date").alias("date_day"))
        .agg(*revenue("gross"))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per category.

    Includes trailing 7-day, month-to-date and prior-year revenue.
    """
    shop = open_shop(spark, data_dir)
    daily = materialize(
        daily_category_revenue(shop).join(shop.dim_date, "date_day", "semi")
    )
    # From here on there is at most one row per conformed category and calendar day.
    date_spine = (
        daily.agg(
            collect_set("category").alias("categories"),
            sequence(F.min("date_day"), F.max("date_day")).alias("days"),
        )
        .select(explode("categories").alias("category"), "days")
        .select("category", explode("days").alias("date_day"))
    )
    series = (
        union_by_name([daily, date_spine])
        .groupBy("category", "date_day")
        .agg(sum_money("gross_revenue").alias("gross_revenue"))
    )
    date_window = Window.partitionBy("category").orderBy("date_day")
    month_window = Window.partitionBy("category", trunc("date_day", "month")).orderBy(
        "date_day"
    )
    total = F.sum("gross_revenue")
    return series.withColumns(
        {
            "trailing_7_days": total.over(date_window.rowsBetween(-6, 0)).cast(
                MONEY_TOTAL_TYPE
            ),
            "month_to_date": total.over(month_window).cast(MONEY_TOTAL_TYPE),
            "year_ago": lag("gross_revenue", YEAR_AGO_DAYS).over(date_window),
        }
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 order values, per city and overall."""
    shop = open_shop(spark, data_dir)
    cities = exclude_test_customers(shop.silver_customers).select("customer_id", "city")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "order_amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            shop.silver_orders.filter(is_billable()), cities, "customer_id", "inner"
        )
        .withColumn("city", explode_with_subtotal(col("city")))
        .groupBy("city")
        .agg(
            count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, share, gateway retries and returns for each payment method."""
    shop = open_shop(spark, data_dir)
    attempts = shop.silver_payments.groupBy("order_id").agg(
        count("*").alias("attempts"), F.sum("amount").alias("attempted")
    )
    payment_count = count("*")
    monthly_payment_count = F.sum(payment_count).over(Window.partitionBy("year_month"))
    return (
        shop.stg_payments.join(attempts, "order_id")
        .join(shop.stg_orders, "order_id")
        .withColumn("year_month", year_month(utc_date("paid_at")))
        .groupBy("year_month", "method")
        .agg(
            payment_count.alias("payment_count"),
            sum_money("amount").alias("amount"),
            safe_divide(payment_count, monthly_payment_count).alias("share_of_month"),
            count_if(col("attempts") > 1).alias("retried_orders"),
            sum_money(col("attempted") - col("amount")).alias("retried_amount"),
            count_if(is_returned()).alias("returned_orders"),
        )
    )
