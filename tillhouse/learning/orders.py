"""Propensity models for order returns and repeat purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    when,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import day
from tillhouse.lake import Lake, open_shop
from tillhouse.learning.classifier import train_and_score, log_size
from tillhouse.models.rules import CATEGORIES, PAYMENT_METHODS, is_billable, is_returned
from tillhouse.operators.joins import lookup_join

REPEAT_HORIZON = timedelta(days=90)
RECENT_DAYS = (30, 90, 180, 365)


def order_return_model(
    spark: SparkSession, data_dir: str, cutoff: date, root: str | None = None
) -> DataFrame:
    """Score return risk of completed orders from ``cutoff`` on, using basket and payment data."""
    shop = open_shop(spark, data_dir)
    categories = shop.silver_products.select("product_id", "category")
    category_counts = [
        count_if(col("category") == category) for category in CATEGORIES.values
    ]
    baskets = (
        lookup_join(shop.stg_order_items, categories, "product_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.max("item_price").alias("dearest"),
            array(*category_counts).alias("category_lines"),
        )
    )
    orders = (
        shop.stg_orders.filter(col("status").isin("Delivered", "Returned"))
        .join(baskets, "order_id", "left")
        .join(shop.stg_payments, "order_id", "left")
    )
    category_lines = [col("category_lines")[i] for i in range(len(category_counts))]
    features = [
        *[
            log_size(col(name))
            for name in ("order_amount", "lines", "units", "dearest")
        ],
        *[line_count > 0 for line_count in category_lines],
        *[safe_divide(line_count, col("lines")) for line_count in category_lines],
        *[col("method") == method for method in PAYMENT_METHODS.values],
    ]
    return train_and_score(
        orders.withColumn("label", is_returned()),
        "order_id",
        features,
        col("order_date") < day(cutoff),
        Lake(spark, root).path("models", "order_return"),
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date,
    root: str | None = None,
    training_snapshots: int = 2,
) -> DataFrame:
    """Score the 90-day repeat purchase probability of customers who ordered before ``cutoff``.

    The model is trained on earlier snapshot dates whose labels were fully observed by the cutoff.
    There are ``training_snapshots`` such dates, 90 days apart, so each customer contributes at most
    that many training rows. Features use the customer's full history before the snapshot date.
    """
    snapshot_dates = [
        day(cutoff - i * REPEAT_HORIZON) for i in range(training_snapshots + 1)
    ]
    order_age = datediff("asked_on", "order_date")
    past_order_age = when(order_age > 0, order_age)
    customer_snapshots = (
        open_shop(spark, data_dir)
        .stg_orders.filter(is_billable())
        .withColumn("asked_on", explode(array(*snapshot_dates)))
        .groupBy("customer_id", "asked_on")
        .agg(
            bool_or(order_age.between(1 - REPEAT_HORIZON.days, 0)).alias("label"),
            count(past_order_age).alias("orders"),
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            F.sum(when(order_age > 0, col("order_amount"))).alias("spent"),
            *[
                count_if(past_order_age <= days).alias(f"last_{days}_days")
                for days in RECENT_DAYS
            ],
        )
        .filter(col("orders") > 0)
    )
    feature_names = [
        "orders",
        "recency",
        "tenure",
        "spent",
        *[f"last_{n}_days" for n in RECENT_DAYS],
    ]
    expected_orders_since_last = col("recency") * col("orders") / col("tenure")
    return train_and_score(
        customer_snapshots,
        "customer_id",
        map(log_size, [*map(col, feature_names), expected_orders_since_last]),
        col("asked_on") < day(cutoff),
        Lake(spark, root).path("models", "repeat_purchase"),
    )
