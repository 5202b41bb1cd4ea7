"""Customer value, retention and household reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    datediff,
    lit,
    months_between,
    trunc,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, safe_divide
from tillhouse.functions.times import year_month
from tillhouse.lake import open_shop
from tillhouse.models.measures import revenue
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_rank
from tillhouse.scratch import materialize


def compute_buyer_rfm(billable_orders: DataFrame) -> DataFrame:
    """Compute each buyer's recency (relative to the latest order overall), order count and revenue."""
    buyers = materialize(
        billable_orders.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            *revenue("gross", "net"),
        )
    )
    latest_order_date = buyers.agg(F.max("last_order")).scalar()
    recency = datediff(latest_order_date, "last_order").alias("recency_days")
    return buyers.select(
        "customer_id", recency, "order_count", "gross_revenue", "net_revenue"
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and revenue, with rank and decile by net revenue."""
    buyers = compute_buyer_rfm(open_shop(spark, data_dir).billable_orders)
    buyer_count = buyers.agg(count("*")).scalar()
    decile = call_function("div", 10 * (col("revenue_rank") - 1), buyer_count) + 1
    ranked_buyers = with_rank(buyers, "net_revenue", "revenue_rank")
    return ranked_buyers.withColumn("revenue_decile", decile.cast("int"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers, retention and cumulative revenue per signup cohort."""
    shop = open_shop(spark, data_dir)
    customers = shop.dim_customer.withColumn("cohort", trunc("signup_date", "month"))
    cohort_sizes = customers.groupBy("cohort").agg(count("*").alias("cohort_size"))
    activity = (
        shop.billable_orders.groupBy(
            "customer_id", trunc("order_date", "month").alias("month")
        )
        .agg(*revenue("gross"))
        .join(customers, "customer_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            sum_money("gross_revenue").alias("spent"),
        )
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    return activity.join(cohort_sizes, "cohort").select(
        year_month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide(col("active_customers"), col("cohort_size")).alias("retention"),
        col("spent").alias("gross_revenue"),
        F.sum("spent")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("cumulative_revenue"),
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households linked directly or transitively by shared web sessions."""
    events = open_shop(spark, data_dir).silver_web_events
    session_customers = materialize(
        events.select("session_id", "customer_id").dropna().distinct()
    )
    # Link each account to its session's minimum customer ID, which needs only one edge per account.
    shared_sessions = (
        session_customers.groupBy("session_id")
        .agg(F.min("customer_id").alias("dst"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = lookup_join(
        session_customers, shared_sessions, "session_id", "inner"
    ).withColumnRenamed("customer_id", "src")
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    members = (
        session_customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id", coalesce("component", "customer_id").alias("household_id")
        )
    )
    non_root_counts = components.groupBy(col("component").alias("household_id")).count()
    household_size = coalesce(col("count") + 1, lit(1)).alias("household_size")
    return lookup_join(members, non_root_counts, "household_id").select(
        "customer_id", "household_id", household_size
    )
